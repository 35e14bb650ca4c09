"""Stream deduplication without a watermark, so duplicates are dropped no matter how late they arrive."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def deduplicate_stream(
    df: DataFrame, keys: Sequence[str], exempt: str | None = None
) -> DataFrame:
    """Deduplicate a stream on ``keys``, emitting one row per key in the micro-batch where it first arrives.

    ``dropDuplicates`` alone would shuffle every duplicate to the one task that holds the key's state. To avoid skew
    from a retry storm, each task first removes exact duplicates within each Arrow batch.

    Args:
        exempt: A column holding the source file split ID for rows that bypass deduplication, and null otherwise.
            Exempt rows get sequence numbers in read order, which is deterministic across task retries.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_offset = 0
        for batch in batches:
            if exempt is not None:
                non_exempt_mask = batch[exempt].is_null().to_numpy(zero_copy_only=False)
                sequence_numbers = pa.array(
                    row_offset + np.arange(len(batch)), mask=non_exempt_mask
                )
                batch = batch.drop_columns("serial").append_column(
                    "serial", sequence_numbers
                )
                row_offset += len(batch)
            yield from pa.table(batch).group_by(
                batch.column_names, use_threads=False
            ).aggregate([]).to_batches()

    input_df = df.withColumn("serial", lit(None).cast("bigint"))
    batch_deduped_df = input_df.mapInArrow(deduplicate_batches, input_df.schema)
    return batch_deduped_df.dropDuplicates(
        list(keys) if exempt is None else [*keys, exempt, "serial"]
    ).drop("serial")
