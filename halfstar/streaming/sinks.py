"""Exactly-once table sinks for streaming queries.

Each micro-batch is committed atomically as one output folder entry, named by its batch ID. Writes are idempotent: if
Spark replays a committed batch after a restart, the entry already exists and the write is skipped.

Every sink takes a trigger ``interval`` such as ``"1 minute"``. Without one, it processes all available data and stops.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from halfstar.session import create_local_dataframe
from halfstar.sources.keyed_table import KeyedTable
from halfstar.sources.output import OutputFolder
from halfstar.sources.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]

# Store state off-heap in RocksDB and checkpoint only each batch's changes. Explicit session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A running streaming query and a ``read`` function that returns its result as of the last committed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def viewed_as(self, transform: Transform) -> "StreamJob":
        """Return a job for the same query that applies ``transform`` to its table on every read."""
        return StreamJob(self.query, lambda: transform(self.read()))

    def wait(self) -> DataFrame:
        """Block until the query terminates, then return the result."""
        try:
            self.query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop the query. Restarting the job with the same output folder resumes from its checkpoint."""
        self.query.stop()


def upsert_sink(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    output: OutputFolder,
    name: str,
    interval: str | None,
) -> StreamJob:
    """Sync table ``name`` with a streaming aggregate, upserting only the groups updated in each batch."""
    table = KeyedTable(output.child(name), tuple(keys))

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.version():
            table.upsert(updates_df, batch_id)
        else:
            _replay_batch(updates_df)

    query = _start(aggregate_df, write_batch, output, name, interval)
    return StreamJob(
        query,
        lambda: (
            table.read() if table.exists() else _create_empty_dataframe(aggregate_df)
        ),
    )


def append_sink(
    stream_df: DataFrame,
    output: OutputFolder,
    name: str,
    interval: str | None,
    transform: Transform,
) -> StreamJob:
    """Apply ``transform`` to each batch and append the result to Parquet table ``name``, partitioned by ``batch``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition = f"{name}/batch={batch_id}"
        if output.has(partition):
            _replay_batch(batch_df)
        else:
            # Materialize first: the transform may scan its input repeatedly, and each scan would update the state.
            output.table(partition, lambda: transform(materialize(batch_df)))

    query = _start(stream_df, write_batch, output, name, interval)
    return StreamJob(
        query,
        lambda: _read_finished_batches(
            output.child(name), lambda: transform(_create_empty_dataframe(stream_df))
        ),
    )


def routing_sink(
    stream_df: DataFrame,
    table_columns: Mapping[str, Sequence[str]],
    table_index: Column,
    output: OutputFolder,
    interval: str | None,
) -> StreamJob:
    """Append each row to one of several tables, as in :meth:`OutputFolder.tables`. The job reads the first table."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partitions = {
            f"{name}/batch={batch_id}": columns
            for name, columns in table_columns.items()
        }
        if all(map(output.has, partitions)):
            _replay_batch(batch_df)
        else:
            output.tables(partitions, lambda: batch_df, table_index)

    name, columns = next(iter(table_columns.items()))
    query = _start(stream_df, write_batch, output, name, interval)
    return StreamJob(
        query,
        lambda: _read_finished_batches(
            output.child(name),
            lambda: _create_empty_dataframe(stream_df).select(*columns),
        ),
    )


def incremental_aggregate_sink(
    stream_df: DataFrame,
    aggregate_batch: Transform,
    combine: Transform,
    keys: Sequence[str],
    output: OutputFolder,
    name: str,
    interval: str | None,
) -> StreamJob:
    """Maintain a mergeable aggregate by upserting the partial results of ``aggregate_batch`` into table ``name``.

    The table holds all the state, so keys are not duplicated in a state store.
    """
    table = KeyedTable(output.child(name), tuple(keys), combine)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.version():
            table.upsert(aggregate_batch(batch_df), batch_id)

    query = _start(stream_df, write_batch, output, name, interval)
    return StreamJob(
        query,
        lambda: (
            table.read()
            if table.exists()
            else aggregate_batch(_create_empty_dataframe(stream_df))
        ),
    )


def _start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    output: OutputFolder,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    spark = stream_df.sparkSession
    settings = {
        key: value
        for key, value in STATE_STORE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    checkpoint_path = output.path_of(f"_checkpoints/{name}")
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _temporary_settings(spark, settings):
        return writer.foreachBatch(write_batch).start()


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query copies them at startup, so they can be restored right after."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _read_finished_batches(
    folder: OutputFolder, default_factory: Callable[[], DataFrame]
) -> DataFrame:
    batches = folder.names()
    if not batches:
        return default_factory()
    return folder.spark.read.schema(folder.read(batches[0]).schema).parquet(
        *map(folder.path_of, batches)
    )


def _replay_batch(batch_df: DataFrame) -> None:
    """Run an already written batch through the noop sink, since its state is committed only when it is evaluated."""
    batch_df.write.format("noop").mode("append").save()


def _create_empty_dataframe(stream_df: DataFrame) -> DataFrame:
    return create_local_dataframe(stream_df.sparkSession, [], stream_df.schema)
