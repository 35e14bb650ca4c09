"""Reproducible random sampling with an exact sample size."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64

from halfstar.operators.selection import (
    HASH_BITS,
    top_level_bucket,
    select_rows_by_rank,
)
from halfstar.session import create_local_dataframe


def sample_rows(df: DataFrame, size: int = 10, seed: int = 1) -> DataFrame:
    """Draw a small sample without replacement: exactly ``size`` rows, or all rows if there are fewer.

    Ranks are drawn from 1 to the row count and looked up in hash order. Every row, including each exact duplicate, is
    therefore equally likely, and the result does not depend on input order or partitioning. To sample a fraction of a
    table, use the stratified split.
    """
    sort_key = shiftrightunsigned(xxhash64(*df.columns), 64 - HASH_BITS)
    bucket_sizes = dict(df.groupBy(top_level_bucket(sort_key)).count().collect())
    total = sum(bucket_sizes.values())
    ranks = random.Random(seed).sample(range(1, total + 1), min(size, total))
    matches = select_rows_by_rank(df, sort_key, ranks, bucket_sizes)
    return create_local_dataframe(
        df.sparkSession, [match.row for match in matches], df.schema
    )
