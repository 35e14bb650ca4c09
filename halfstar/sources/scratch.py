"""Intermediate tables, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from halfstar.sources import filesystem

_RUN_TOKEN = uuid4().hex[:12]

_temporary_paths: ContextVar[list[str]] = ContextVar("temporary_paths")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="halfstar-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch directory, which is deleted when the application exits."""
    run_dir = f"{get_checkpoint_root(spark)}/halfstar-{spark.sparkContext.applicationId}-{_RUN_TOKEN}"
    filesystem.ensure_temp_directory(spark, run_dir)
    return f"{run_dir}/{prefix}-{uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table in scratch space and read it back.

    This truncates the lineage and gives Spark the table's actual size, which it uses to decide on broadcast joins.
    """
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "table"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete all tables materialized within a ``with`` block on exit. They must not be read afterwards."""
    paths = []
    token = _temporary_paths.set(paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for path in paths:
            filesystem.delete_directory(spark, path)


class IterationState:
    """The state of an iterative job. Only the latest version is retained in scratch space."""

    def __init__(self) -> None:
        self._path = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, which may depend on the previous version, and then delete that version."""
        previous_path, self._path = self._path, new_scratch_path(
            rows.sparkSession, "state"
        )
        materialized_df = _write_and_reload(rows, self._path)
        if previous_path is not None:
            filesystem.delete_directory(rows.sparkSession, previous_path)
        return materialized_df


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    _temporary_paths.get([]).append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
