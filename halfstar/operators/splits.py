"""Exact, reproducible train/test splits of valid ratings.

Sampling selects the rows with the lowest seeded hashes, so only rows with a low hash can be selected. Those rows are
materialized as a candidate pool, and all cutoff searches and coverage fixes run on that pool. The remaining rows are
only counted, then unioned back in at the end.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import suppress
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    isnotnull,
    lit,
    posexplode,
    shiftleft,
    struct,
    when,
)

from halfstar.functions.ratings import sampling_hash_int, sampling_hash, to_half_steps
from halfstar.operators.coverage import is_covered, flag_known_keys
from halfstar.operators.joins import count_by_key, lookup_join
from halfstar.operators.reshape import union_with_label, union_all
from halfstar.operators.selection import (
    BITS_PER_STEP,
    HASH_BITS,
    RankMatch,
    top_level_bucket,
    select_rows_by_rank,
)
from halfstar.schema import RATING_COLUMNS
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize

TEST_SHARE = Fraction(1, 10)
STRATUM_QUANTILES = (0.0, 0.25, 0.5, 0.75, 1.0)

# The initial pool covers share * POOL_MARGIN of the hash space. If that is too small, it grows by POOL_GROWTH_FACTOR.
POOL_MARGIN = Fraction(4, 3)
POOL_GROWTH_FACTOR = 3

TRAIN, VALIDATION, HOLDOUT = SPLIT_NAMES = ("train", "validation", "holdout")

_NUM_BUCKETS = 1 << BITS_PER_STEP


def stratified_split(
    ratings: DataFrame, seed: int = 1, share: Fraction = TEST_SHARE
) -> DataFrame:
    """Add ``stratum`` and ``is_test`` columns, marking exactly ``share`` of each stratum (rounded up) as test rows.

    Strata are bounded by the distinct rating quartiles. Within a stratum, rows are sampled in seeded hash order.
    Ranking the rows would send each stratum to a single task, so the last sampled row is looked up instead and used
    as a cutoff for every row. The ratings are never sorted or shuffled.
    """

    def split_pool(pool: _CandidatePool) -> DataFrame:
        flagged, stratum = pool.draw(pool.rows, seed, share)
        labelled = flagged.select(*RATING_COLUMNS, "is_test").unionByName(
            pool.rest.withColumn("is_test", lit(False))
        )
        return labelled.select(*RATING_COLUMNS, stratum.alias("stratum"), "is_test")

    return _split_with_pool_retry(ratings, [seed], [], share, split_pool)


def covered_split(train: DataFrame, candidates: DataFrame) -> DataFrame:
    """Label rows ``train`` or ``test`` so that every test user and movie also appears in the training set.

    Candidates with an unseen user or movie are reassigned to training, with ``moved`` set. Coverage is evaluated once,
    against the original training set, so a moved row does not cover other candidates.
    """
    labels = {
        "split_name": when(is_covered(), "test").otherwise(TRAIN),
        "moved": ~is_covered(),
    }
    labelled = (
        flag_known_keys(candidates, train)
        .withColumns(labels)
        .select(*candidates.columns, *labels)
    )
    return train.withColumns(
        {"split_name": lit(TRAIN), "moved": lit(False)}
    ).unionByName(labelled)


def nested_split(
    ratings: DataFrame, seeds: tuple[int, int] = (1, 2), share: Fraction = TEST_SHARE
) -> DataFrame:
    """Add ``split_name``: sample ``holdout`` from all rows, then ``validation``, and label the remainder ``train``.

    After each stratified sample, rows whose user or movie has no unsampled row are put back. The two seeds should
    differ: with the same seed, the rows put back after the first sample would be selected first again.
    """

    def split_pool(pool: _CandidatePool) -> DataFrame:
        development, holdout = pool.hold_out(pool.rows, seeds[0], share)
        train, validation = pool.hold_out(development, seeds[1], share)
        labelled = union_with_label(
            {TRAIN: train, VALIDATION: validation, HOLDOUT: holdout}, "split_name"
        )
        return labelled.select(*RATING_COLUMNS, "split_name").unionByName(
            union_with_label({TRAIN: pool.rest}, "split_name")
        )

    return _split_with_pool_retry(
        ratings, seeds, ["user_id", "movie_id"], share, split_pool
    )


class _PoolTooSmallError(Exception):
    """Raised when the pool cannot fill a stratum's sample, e.g. because the stratum is tiny or mostly duplicates."""


class _CandidatePool:
    """Ratings divided into sampling candidates (``rows``) and all other rows (``rest``).

    A row is a candidate if its hash for any seed falls in the first ``num_buckets`` buckets. Candidates are
    materialized with their sample keys, the leading bits of each hash as an integer. For ``rest``, only the row count
    per rating value and the values of ``keys`` that it does not contain are stored.
    """

    def __init__(
        self,
        ratings: DataFrame,
        seeds: Sequence[int],
        keys: Sequence[str],
        num_buckets: int,
    ) -> None:
        ratings = ratings.select(*RATING_COLUMNS)
        is_pooled = lit(num_buckets >= _NUM_BUCKETS)
        for seed in seeds:
            is_pooled |= sampling_hash(seed) < f"{num_buckets:0{BITS_PER_STEP // 4}x}"
        sample_keys = {
            _sample_key_column(seed): sampling_hash_int(seed, HASH_BITS // 4)
            for seed in seeds
        }
        self.rows = materialize(ratings.where(is_pooled).withColumns(sample_keys))
        self.rest = ratings.where(~is_pooled)
        self._buckets, self._key_counts = num_buckets, {
            key: count_by_key(self.rows, key) for key in keys
        }

        # Subtract the pool's counts from the overall counts to avoid hashing the rows outside the pool.
        signed = union_with_label(
            {1: ratings, -1: self.rows.select(*RATING_COLUMNS)}, "sign"
        )
        exploded = signed.select(
            "sign", posexplode(array(*keys, to_half_steps())).alias("kind", "value")
        )
        rest_counts = exploded.groupBy("kind", "value").agg(F.sum("sign").alias("n"))
        is_rating = col("kind") == len(keys)
        self._census = materialize(rest_counts.where(is_rating | (col("n") == 0)))
        self._rest_counts = [
            (steps / 2, _NUM_BUCKETS - 1, n)
            for _, steps, n in self._census.where(is_rating).collect()
        ]

    def hold_out(
        self, pool_df: DataFrame, seed: int, share: Fraction
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``pool_df`` into the remaining rows and a test set whose users and movies all appear outside it."""
        flagged, _ = self.draw(pool_df, seed, share)
        exploded = flagged.select(
            "is_test", posexplode(array(*self._key_counts)).alias("kind", "value")
        )
        test_only_keys = (
            exploded.groupBy("kind", "value")
            .agg(bool_and("is_test").alias("lost"))
            .where("lost")
        )
        uncovered_keys = materialize(
            test_only_keys.join(self._census, ["kind", "value"], "left_semi")
        )

        candidates = flagged.where("is_test")
        is_uncovered = lit(False)
        for key_index, (key, counts) in enumerate(self._key_counts.items()):
            uncovered_ids = (
                uncovered_keys.where(col("kind") == key_index)
                .drop("kind")
                .toDF(key, f"{key}_lost")
            )
            candidates = lookup_join(candidates, key, uncovered_ids, counts=counts)
            is_uncovered |= isnotnull(f"{key}_lost")
        candidates = materialize(
            candidates.select(*pool_df.columns, (~is_uncovered).alias("is_test"))
        )
        remaining = flagged.unionByName(candidates).where(~col("is_test"))
        return remaining.drop("is_test"), candidates.where("is_test").drop("is_test")

    def draw(
        self, pool_df: DataFrame, seed: int, share: Fraction
    ) -> tuple[DataFrame, Column]:
        """Sample ``pool_df`` and ``rest`` together; return ``pool_df`` with ``is_test``, and the stratum expression."""
        sample_key = col(_sample_key_column(seed))
        # Safe to collect: at most 10 rating values times 4,096 buckets.
        arrow_counts = (
            pool_df.groupBy("rating", top_level_bucket(sample_key)).count().toArrow()
        )
        pooled_counts = zip(*(column.to_pylist() for column in arrow_counts.columns))
        counts = pd.DataFrame(
            [*pooled_counts, *self._rest_counts], columns=["rating", "bucket", "n"]
        ).query("n > 0")
        boundaries = _inner_stratum_boundaries(
            counts.groupby("rating").n.sum().to_dict()
        )
        strata = 1 + np.searchsorted(boundaries, counts.rating)
        stratum_sizes = counts.n.groupby(strata).sum().to_dict()
        sample_sizes = [math.ceil(size * share) for size in stratum_sizes.values()]
        if (
            (counts.n * (counts.bucket < self._buckets)).groupby(strata).sum()
            < sample_sizes
        ).any():
            raise _PoolTooSmallError

        # Ordered by (stratum, sample key), each cutoff's rank is the stratum's start offset plus its sample size.
        stratum = _value_for_stratum(boundaries, range(1, len(boundaries) + 2))
        sort_key = shiftleft(stratum.cast("bigint"), HASH_BITS) + sample_key
        cutoff_ranks = [
            start + size
            for start, size in zip(
                accumulate(stratum_sizes.values(), initial=0), sample_sizes
            )
        ]
        bucket_sizes = (
            counts.n.groupby((strata << BITS_PER_STEP) + counts.bucket).sum().to_dict()
        )
        cutoffs = select_rows_by_rank(
            pool_df,
            sort_key,
            cutoff_ranks,
            bucket_sizes,
            tie_breaker=struct(sampling_hash(seed), "rating"),
        )
        return (
            _label_test_rows(
                pool_df, sample_key, boundaries, dict(zip(stratum_sizes, cutoffs))
            ),
            stratum,
        )


def _split_with_pool_retry(
    ratings: DataFrame,
    seeds: Sequence[int],
    keys: Sequence[str],
    share: Fraction,
    split_fn: Callable[[_CandidatePool], DataFrame],
) -> DataFrame:
    """Retry ``split_fn`` with larger pools, up to all rows. Every sufficiently large pool gives the same result."""
    if not 0 < share <= 1:
        raise ValueError("the share must be above 0 and at most 1")
    num_buckets = math.ceil(share * POOL_MARGIN * _NUM_BUCKETS)
    while True:
        with suppress(_PoolTooSmallError):
            return split_fn(_CandidatePool(ratings, seeds, keys, num_buckets))
        num_buckets *= POOL_GROWTH_FACTOR


def _sample_key_column(seed: int) -> str:
    return f"ticket_{seed}"


def _value_for_stratum(boundaries: Sequence[float], values: Sequence[int]) -> Column:
    """Map each row's stratum to its entry in ``values``, which is ordered from the lowest stratum to the highest."""
    value = lit(values[-1])
    for boundary, lower_value in reversed(list(zip(boundaries, values))):
        value = when(col("rating") <= boundary, lower_value).otherwise(value)
    return value


def _inner_stratum_boundaries(rating_counts: Mapping[float, int]) -> list[float]:
    """Return the distinct, linearly interpolated quartiles strictly between the minimum and maximum rating."""
    values = sorted(rating_counts)
    if not values:
        return []
    cumulative_counts = list(accumulate(rating_counts[value] for value in values))

    def quantile(level: float) -> float:
        position = level * (cumulative_counts[-1] - 1)
        lower, upper = (
            values[bisect_right(cumulative_counts, index)]
            for index in (math.floor(position), math.ceil(position))
        )
        return lower + (upper - lower) * (position % 1)

    return sorted({quantile(level) for level in STRATUM_QUANTILES})[1:-1]


def _label_test_rows(
    df: DataFrame,
    sample_key: Column,
    boundaries: Sequence[float],
    cutoffs: Mapping[int, RankMatch],
) -> DataFrame:
    """Add ``is_test``, true for rows whose sample key is at or below their stratum's cutoff.

    If a cutoff falls within a group of rows with the same sample key, such as exact duplicates, no predicate can
    separate them. Those rows are filtered out and rebuilt with their labels, preserving the row count.
    """
    sentinel_key = -1
    cutoff_keys = [sentinel_key] * (len(boundaries) + 1)
    tied_keys = [sentinel_key] * (len(boundaries) + 1)
    rebuilt_dfs = []
    for stratum, cutoff in cutoffs.items():
        cutoff_keys[stratum - 1] = cutoff.sort_key % (1 << HASH_BITS)
        if cutoff.number < sum(num_copies for _, num_copies in cutoff.rows):
            tied_keys[stratum - 1] = cutoff_keys[stratum - 1]
            rebuilt_dfs += _rebuild_tied_rows(df, cutoff)

    if rebuilt_dfs:
        df = df.where(sample_key != _value_for_stratum(boundaries, tied_keys))
    return union_all(
        [
            df.withColumn(
                "is_test", sample_key <= _value_for_stratum(boundaries, cutoff_keys)
            ),
            *rebuilt_dfs,
        ]
    )


def _rebuild_tied_rows(
    template_df: DataFrame, cutoff: RankMatch
) -> Iterator[DataFrame]:
    """Yield the tied rows, marking the first ``cutoff.number`` as test. Each group is spread across all partitions."""
    spark = template_df.sparkSession
    num_remaining = cutoff.number
    for row, num_copies in cutoff.rows:
        values = [
            lit(value).cast(field.dataType).alias(field.name)
            for value, field in zip(row, template_df.schema)
        ]
        num_test = min(num_copies, num_remaining)
        num_remaining -= num_test
        for is_test, count in ((True, num_test), (False, num_copies - num_test)):
            if count:
                repeated = spark.range(
                    count, numPartitions=min(count, get_shuffle_partitions(spark))
                )
                yield repeated.select(*values, lit(is_test).alias("is_test"))
