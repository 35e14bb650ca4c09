"""Output directories with write-once entries."""

import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.types import StructType

from halfstar.session import create_local_dataframe
from halfstar.sources import filesystem
from halfstar.sources.scratch import new_scratch_path, temporary_tables

_log = logging.getLogger(__name__)

_SCHEMA_FILE = "_schema.json"
_RUN_FILE = "_run.json"
_FINISHED_FILE = "_FINISHED"


@dataclass(frozen=True)
class OutputFolder:
    """An output directory for a job's tables and models.

    Each entry is written to a hidden staging path, renamed when complete, and then committed with a marker file,
    because directory renames are not atomic on object stores. A rerun reuses committed entries and builds only the
    rest. Entries are never overwritten or deleted. Only one job may write to a directory at a time.
    """

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "OutputFolder":
        """Return a new temporary directory that is deleted when the application exits."""
        return cls(spark, new_scratch_path(spark, prefix))

    @classmethod
    def for_run(
        cls, spark: SparkSession, path: str, job: str, *inputs: str
    ) -> "OutputFolder":
        """Open ``path`` for a job reading the files under ``inputs``, failing if it was used for another job or input.

        Committed entries are reused, so this check prevents stale results when the inputs change.
        """
        paths = [
            match
            for pattern in inputs
            for match in filesystem.expand_glob(spark, pattern)
        ]
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        fingerprint_df = files.agg(
            count("*").alias("files"),
            bit_xor(xxhash64("path", "length", "modificationTime")).alias("checksum"),
        )
        run_metadata = {"job": job, "inputs": fingerprint_df.first().asDict()}
        folder = cls(spark, path)
        if folder.document(_RUN_FILE, run_metadata) != run_metadata:
            raise FileExistsError(
                f"{path} holds the results of another job or other inputs; choose a new folder"
            )
        return folder

    def child(self, name: str) -> "OutputFolder":
        """Return the subdirectory ``name``."""
        return OutputFolder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        """Return the path of the entry ``name``."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the entry ``name`` is committed. A single file appears atomically and needs no marker."""
        path = self.path_of(name)
        return filesystem.is_file(self.spark, path) or filesystem.exists(
            self.spark, f"{path}/{_FINISHED_FILE}"
        )

    def names(self) -> list[str]:
        """Return the sorted names of the committed entries."""
        entries = filesystem.list_directory(self.spark, self.path)
        return [
            name
            for name in entries
            if not name.startswith(("_", ".")) and self.has(name)
        ]

    def publish(self, name: str, write: Callable[[str], None]) -> str:
        """Create the entry ``name`` with ``write``, unless it is already committed, and return its path.

        Any scratch tables that ``write`` materializes are deleted afterwards.
        """
        if self.has(name):
            _log.info("reusing %s", self.path_of(name))
        else:
            staging_path = self._hidden_path("draft")
            with temporary_tables(self.spark):
                write(staging_path)
            self._finish(staging_path, name)
        return self.path_of(name)

    def subfolder(
        self, name: str, write_entries: Callable[["OutputFolder"], None]
    ) -> "OutputFolder":
        """Publish a subdirectory whose entries must be committed together or not at all."""
        return OutputFolder(
            self.spark,
            self.publish(
                name, lambda path: write_entries(OutputFolder(self.spark, path))
            ),
        )

    def table(
        self,
        name: str,
        source: DataFrame | Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Publish ``source`` as a Parquet table and read it back.

        Pass a callable if building the DataFrame is itself expensive: it is skipped if the table is already committed.
        """

        def write(path: str) -> None:
            df = source if isinstance(source, DataFrame) else source()
            # Local DataFrames are small, so write a single file, which also preserves row order.
            writer = df.coalesce(1).write if df.isLocal() else df.write
            writer.parquet(path, partitionBy=list(partition_by) or None)
            filesystem.write_text(
                self.spark, f"{path}/{_SCHEMA_FILE}", df.schema.json()
            )

        self.publish(name, write)
        return self.read(name)

    def tables(
        self,
        columns_by_table: Mapping[str, Sequence[str]],
        build_df: Callable[[], DataFrame],
        table_index_col: Column,
        check: Callable[[DataFrame], None] | None = None,
    ) -> list[DataFrame]:
        """Publish several tables in a single pass over the result of ``build_df``, and read each one back.

        Args:
            columns_by_table: Maps each table name to the columns it is read with.
            table_index_col: Zero-based index of each row's target table.
            check: Validates all staged rows and may raise an error to prevent publishing.
        """
        if not all(map(self.has, columns_by_table)):
            staging_path = self._hidden_path("draft")
            with temporary_tables(self.spark):
                df = build_df()
                df.withColumn("table_no", table_index_col).write.parquet(
                    staging_path, partitionBy="table_no"
                )
                if check is not None:
                    check(self.spark.read.schema(df.schema).parquet(staging_path))
            for table_no, (name, columns) in enumerate(columns_by_table.items()):
                if not self.has(name):
                    partition_path = f"{staging_path}/table_no={table_no}"
                    schema = df.select(*columns).schema
                    if not filesystem.exists(self.spark, partition_path):
                        create_local_dataframe(self.spark, [], schema).write.parquet(
                            partition_path
                        )
                    filesystem.write_text(
                        self.spark, f"{partition_path}/{_SCHEMA_FILE}", schema.json()
                    )
                    self._finish(partition_path, name)
            filesystem.delete_directory(self.spark, staging_path)
        return [self.read(name) for name in columns_by_table]

    def read(self, name: str) -> DataFrame:
        """Read the committed table ``name`` with its saved schema, even if the table is empty."""
        schema = StructType.fromJson(self.read_document(f"{name}/{_SCHEMA_FILE}"))
        quoted_columns = [
            "`" + column.replace("`", "``") + "`" for column in schema.names
        ]
        return (
            self.spark.read.schema(schema)
            .parquet(self.path_of(name))
            .select(*quoted_columns)
        )

    def document(self, name: str, content: Any) -> Any:
        """Publish a small JSON document, unless it already exists, and return the stored content."""
        self.publish(
            name,
            lambda path: filesystem.write_text(
                self.spark, path, json.dumps(content, indent=2)
            ),
        )
        return self.read_document(name)

    def read_document(self, name: str) -> Any:
        """Read and parse the committed JSON document ``name``."""
        return json.loads(filesystem.read_text(self.spark, self.path_of(name)))

    def _hidden_path(self, prefix: str) -> str:
        return self.path_of(f"_{prefix}-{uuid4().hex}")

    def _finish(self, staging_path: str, name: str) -> None:
        """Commit staged output as ``name``, first moving aside any partial output from an interrupted rename."""
        path = self.path_of(name)
        if filesystem.exists(self.spark, path):
            filesystem.rename(self.spark, path, self._hidden_path("unfinished"))
        filesystem.rename(self.spark, staging_path, path)
        if not self.has(name):
            filesystem.write_text(self.spark, f"{path}/{_FINISHED_FILE}", "")
        _log.info("wrote %s", path)
