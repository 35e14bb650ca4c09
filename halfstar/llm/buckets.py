"""Scattering documents over buckets that fit in a task's memory, with built-in functions alone."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from halfstar.sources.scratch import materialize

# What a row is taken to cost besides its text, so that empty texts fill a bucket too.
ROW_OVERHEAD_BYTES = 256
# Chance does not give a bucket this many times its planned size; only copies of a whole row do.
BUCKET_SKEW_FACTOR = 4


@dataclass(frozen=True)
class Buckets:
    """Documents dealt over buckets.

    Attributes:
        rows: Each input row as the struct ``record``, with its seeded hash ``draw`` and its ``bucket``.
        sizes: The number of rows ``n`` of every ``bucket`` that has any.
        count: The number of buckets.
    """

    rows: DataFrame
    sizes: DataFrame
    count: int


def bucket_documents(
    docs: DataFrame, bucket_bytes: int, seed: int = 0, min_buckets: int = 1
) -> Buckets:
    """Deal documents uniformly over as many buckets as it takes for each to hold about ``bucket_bytes``.

    The bucket follows from the seed, ``doc_id`` and ``text``, so equal texts part and the input's layout does not
    matter. If rows that agree in both crowd a bucket, every row's place in the input is hashed as well. That deal is
    stored, so that a task which is run again cannot come to a different one.
    """
    rows = docs.select(
        struct("*").alias("record"), xxhash64(lit(seed), "doc_id", "text").alias("draw")
    )
    size = (
        coalesce(octet_length("record.text"), lit(0)).cast("long") + ROW_OVERHEAD_BYTES
    )
    total = rows.agg(F.sum(size)).first()[0] or 0
    count = max(min_buckets, math.ceil(total / bucket_bytes))

    load = least(size, lit(bucket_bytes // BUCKET_SKEW_FACTOR))
    buckets = _assign_buckets(rows, count, load)
    if buckets.sizes.filter(col("load") > BUCKET_SKEW_FACTOR * bucket_bytes).isEmpty():
        return buckets
    parted = rows.withColumn("draw", xxhash64("draw", monotonically_increasing_id()))
    return _assign_buckets(materialize(parted), count, load)


def _assign_buckets(rows: DataFrame, count: int, load: Column) -> Buckets:
    dealt = rows.withColumn("bucket", pmod("draw", lit(count)))
    sizes = dealt.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum(load).alias("load")
    )
    return Buckets(dealt, materialize(sizes), count)
