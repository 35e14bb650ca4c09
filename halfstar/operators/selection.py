"""Radix selection of rows by their rank in hash order, without sorting or shuffling the full table.

Counting rows by hash prefix identifies the bucket that contains each requested rank. Only those buckets, a few
thousandths of the table, are refined with longer prefixes until the candidates are few enough to sort in memory.
Exact duplicates are collapsed into one row with a count, so even a row that makes up a third of the table is safe.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftright

from halfstar.sources.scratch import materialize

HASH_BITS = 48
BITS_PER_STEP = 12
MAX_ROWS_IN_MEMORY = 20_000


@dataclass(frozen=True)
class RankMatch:
    """The location of a requested rank: 1-based position ``number`` among the rows with this ``sort_key``.

    Attributes:
        rows: Each distinct row with that key, in order, and its occurrence count. There is almost always just one.
    """

    sort_key: int
    number: int
    rows: Sequence[tuple[tuple, int]]

    @property
    def row(self) -> tuple:
        """The row at the requested rank."""
        return self.rows[
            bisect_left(list(accumulate(count for _, count in self.rows)), self.number)
        ][0]


def top_level_bucket(sort_key: Column) -> Column:
    """Return the top-level bucket of a sort key, a non-negative integer whose low ``HASH_BITS`` bits are a hash."""
    return shiftright(sort_key, HASH_BITS - BITS_PER_STEP)


def select_rows_by_rank(
    df: DataFrame,
    sort_key: Column,
    ranks: Sequence[int],
    bucket_sizes: Mapping[int, int],
    tie_breaker: Column | None = None,
    max_rows_in_memory: int = MAX_ROWS_IN_MEMORY,
) -> list[RankMatch]:
    """Select the rows at a few 1-based ranks, ordered by ``sort_key``, then ``tie_breaker``, then all columns.

    Args:
        bucket_sizes: Row count per :func:`top_level_bucket`. The caller supplies it, as it already needs that scan to
            choose the ranks.
    """
    if not ranks:
        return []
    shift = HASH_BITS - BITS_PER_STEP
    locations = [_locate_bucket(rank, bucket_sizes) for rank in ranks]
    target_buckets = {bucket for bucket, _ in locations}
    num_candidates = sum(bucket_sizes[bucket] for bucket in target_buckets)
    filtered_df = df.filter(top_level_bucket(sort_key).isin(sorted(target_buckets)))
    candidates = filtered_df.groupBy(*df.columns).agg(F.count("*").alias("copies"))

    while num_candidates > max_rows_in_memory and shift > 0:
        shift -= BITS_PER_STEP
        candidates = materialize(candidates)
        bucket_stats = (
            candidates.groupBy(shiftright(sort_key, shift))
            .agg(F.sum("copies"), F.count("*"))
            .collect()
        )
        locations = _refine_buckets(
            locations, {bucket: size for bucket, size, _ in bucket_stats}, BITS_PER_STEP
        )
        target_buckets = {bucket for bucket, _ in locations}
        num_candidates = sum(
            num_distinct
            for bucket, _, num_distinct in bucket_stats
            if bucket in target_buckets
        )
        candidates = candidates.filter(
            shiftright(sort_key, shift).isin(sorted(target_buckets))
        )

    rows_by_key = defaultdict(list)
    keyed_df = candidates.select(
        sort_key, lit(0) if tie_breaker is None else tie_breaker, "*"
    )
    for key, _, *row, count in sorted(keyed_df.collect()):
        rows_by_key[key].append((tuple(row), count))
    key_sizes = {
        key: sum(count for _, count in tied_rows)
        for key, tied_rows in rows_by_key.items()
    }
    return [
        RankMatch(key, rank, rows_by_key[key])
        for key, rank in _refine_buckets(locations, key_sizes, shift)
    ]


def _locate_bucket(rank: int, bucket_sizes: Mapping[int, int]) -> tuple[int, int]:
    """Return the bucket that contains the row at ``rank``, and that row's rank within the bucket."""
    for bucket in sorted(bucket_sizes):
        if rank <= bucket_sizes[bucket]:
            return bucket, rank
        rank -= bucket_sizes[bucket]
    raise IndexError("a place lies beyond the last row")


def _refine_buckets(
    locations: Sequence[tuple[int, int]], sizes: Mapping[int, int], extra_bits: int
) -> list[tuple[int, int]]:
    """Narrow each ``(bucket, rank)`` location to a sub-bucket, whose prefix is ``extra_bits`` bits longer."""
    return [
        _locate_bucket(
            rank,
            {
                sub_bucket: size
                for sub_bucket, size in sizes.items()
                if sub_bucket >> extra_bits == bucket
            },
        )
        for bucket, rank in locations
    ]
