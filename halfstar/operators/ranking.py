"""Top-k ranking and global row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    rint,
    spark_partition_id,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from halfstar.session import create_local_dataframe
from halfstar.sources.scratch import materialize

# Scores that agree to this many decimals are tied, so that floating-point summation order cannot affect a rank.
TIE_DECIMALS = 9


def quantize_score(score: Column | str) -> Column:
    """Scale a score by ``10**TIE_DECIMALS`` and round to a whole number, which is far cheaper than decimal rounding."""
    return rint((col(score) if isinstance(score, str) else score) * 10**TIE_DECIMALS)


def top_k_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, number: str = "rank_no"
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with their 1-based rank in a new first column named by ``number``.

    Each task keeps only its local top ``k``, so no full sort or shuffle is needed. The result is computed eagerly.
    """
    top_rows = df.orderBy(*order_by).limit(k).collect()
    schema = StructType([StructField(number, IntegerType()), *df.schema.fields])
    return create_local_dataframe(
        df.sparkSession,
        [(rank, *row) for rank, row in enumerate(top_rows, start=1)],
        schema,
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], number: str
) -> DataFrame:
    """Add a 1-based global row number without moving all rows to one partition. ``order_by`` must leave no ties.

    Rows are range-partitioned, sorted and numbered within each partition; per-partition counts then give the offsets.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))

    offsets, next_row_number = [], 1
    for partition_id, size, min_id in sorted(
        sorted_df.groupBy("_range").agg(count("*"), F.min("_serial")).collect()
    ):
        offsets.append((partition_id, next_row_number - min_id))
        next_row_number += size

    offsets_df = broadcast(
        create_local_dataframe(df.sparkSession, offsets, "_range int, _shift bigint")
    )
    with_offsets = sorted_df.join(offsets_df, "_range")
    return with_offsets.select(
        *df.columns, (col("_serial") + col("_shift")).alias(number)
    )
