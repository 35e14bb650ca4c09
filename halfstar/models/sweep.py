"""Fit and evaluate the additive model for many penalties at roughly the cost of one fit.

Every penalty gets a complete, exact fit, but all fits share the same shuffles:

1. A movie's effect at any penalty can be computed from its count and total, which are joined to the ratings.
2. The ratings are shuffled by user once. Each task fits the movie and user effects for every penalty and emits only
   sums (see :mod:`halfstar.models.sweep_task`). Hot users are salted; their sums are precomputed and broadcast.
3. The catalog factors are fitted from those sums, and the test error is corrected for them algebraically, in three
   small shuffles with one row per genre string, age or year.

Multiple trials, such as cross-validation folds, also share these shuffles.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.functions.bits import single_bit_mask
from halfstar.functions.moments import sum_or_zero, sum_columns
from halfstar.functions.times import utc_year
from halfstar.models import sweep_task
from halfstar.models.effects import AGE, CATALOG_FACTORS, MOVIE, RELEASE_YEAR, USER
from halfstar.models.sweep_task import (
    FIVE_FACTOR_ERROR,
    TWO_FACTOR_ERROR,
    FitCatalogFactor,
    FitMoviesAndUsers,
    HotUserSums,
    TrialContext,
    level_name,
)
from halfstar.operators.features import movie_age, movie_features
from halfstar.operators.joins import (
    SALT_COL,
    TILE_COL,
    broadcast_lookup_join,
    find_hot_keys_by_column,
    lookup_join,
    tile_columns,
    with_salt,
)
from halfstar.session import run_concurrently, create_local_dataframe
from halfstar.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sweep_task)

_RESULT_SCHEMA = (
    "trial int, n_factors int, lam double, n_scored bigint, squared_error double"
)

# Each movie's rating years are stored as a bitmap. Valid timestamps span 69 years, which takes two 64-bit words.
_FIRST_YEAR = 1970
_YEAR_BITMAP_WORDS = 2


@dataclass(frozen=True)
class Trial:
    """A train/test split by ``part``. The global mean comes from ``mean_parts``, defaulting to ``fit_parts``."""

    fit_parts: tuple[int, ...]
    test_part: int
    mean_parts: tuple[int, ...] | None = None


class _PartSummary(NamedTuple):
    n: int
    total: float
    ages: frozenset[str]


def sweep(
    ratings: DataFrame,
    trials: Sequence[Trial],
    penalties: Sequence[float],
    movies: DataFrame | None = None,
) -> DataFrame:
    """Evaluate the two-factor model, and the five-factor model if a catalog is given, for each trial and penalty.

    Args:
        ratings: Valid ratings with an integer column ``part``.
        penalties: Non-negative regularization strengths. Infinity is allowed and gives a mean-only model.

    Returns:
        A small, eagerly computed table with one row per ``trial`` (its index), ``n_factors`` (2 or 5) and penalty ``lam``.
        ``n_scored`` counts the test rows with no unseen levels, and ``squared_error`` is summed over those rows.
    """
    if not all(penalty >= 0 for penalty in penalties):
        raise ValueError("penalties must not be negative")
    spark = ratings.sparkSession
    penalties = np.array(penalties, dtype=float)

    (movie_sums, summaries), hot_users = run_concurrently(
        spark,
        lambda: _aggregate_by_movie(ratings, trials, movies),
        lambda: find_hot_keys_by_column(ratings, USER)[USER],
    )
    means = [
        _pooled_mean([summaries[part] for part in trial.mean_parts or trial.fit_parts])
        for trial in trials
    ]
    hot_sums = spark.sparkContext.broadcast(
        _aggregate_hot_users(ratings, hot_users, movie_sums, trials, means, penalties)
    )

    ages = [
        frozenset().union(*(summaries[part].ages for part in trial.fit_parts))
        for trial in trials
    ]
    trial_contexts = {
        trial_id: TrialContext(
            trial.fit_parts, trial.test_part, means[trial_id], ages[trial_id]
        )
        for trial_id, trial in enumerate(trials)
        if means[trial_id] is not None
    }
    catalog_factors = () if movies is None else CATALOG_FACTORS
    partitioned = _partition_by_user(ratings, movie_sums, hot_users)
    fit_partition = FitMoviesAndUsers(
        penalties, trial_contexts, hot_sums, catalog_factors
    )
    sums = partitioned.mapInArrow(
        fit_partition, from_arrow_schema(sweep_task.SUMS_SCHEMA)
    )
    for factor in catalog_factors:
        sums = sums.repartition("trial", "level").mapInArrow(
            FitCatalogFactor(factor, penalties), sums.schema
        )

    errors = _collect_error_totals(sums)
    models = (
        {2: TWO_FACTOR_ERROR}
        if movies is None
        else {2: TWO_FACTOR_ERROR, 5: FIVE_FACTOR_ERROR}
    )
    result = [
        (
            trial_id,
            n_factors,
            penalty,
            round(errors[trial_id, model, 0]),
            errors[trial_id, model, index],
        )
        for trial_id in range(len(trials))
        for n_factors, model in models.items()
        for index, penalty in enumerate(penalties, start=1)
    ]
    return create_local_dataframe(spark, result, _RESULT_SCHEMA)


def _aggregate_by_movie(
    ratings: DataFrame, trials: Sequence[Trial], movies: DataFrame | None
) -> tuple[DataFrame, dict[int, _PartSummary]]:
    """Return each movie's row count ``n``, features and per-trial count and total, plus a summary per training part."""
    parts = sorted(
        {
            part
            for trial in trials
            for part in (*trial.fit_parts, *(trial.mean_parts or ()))
        }
    )
    words = range(0 if movies is None else _YEAR_BITMAP_WORDS)
    year_index = utc_year("ts") - _FIRST_YEAR
    df = ratings.withColumns(
        {"word": shiftright(year_index, 6), "bit": single_bit_mask(year_index % 64)}
    )

    sums, masks = {}, {}
    for part in parts:
        in_part = col("part") == part
        sums[f"n_{part}"] = count_if(in_part)
        sums[f"total_{part}"] = sum_or_zero(when(in_part, col("rating")))
        for word in words:
            masks[f"years_{part}_{word}"] = bit_or(
                when(in_part & (col("word") == word), col("bit"))
            )
    aggregates = [aggregate.alias(name) for name, aggregate in (sums | masks).items()]
    per_movie = df.groupBy(MOVIE).agg(count("*").alias("n"), *aggregates)
    if movies is not None:
        per_movie = per_movie.join(movie_features(movies).drop("title"), MOVIE, "left")
    per_movie = materialize(per_movie)

    year_stats = per_movie.groupBy(*([] if movies is None else [RELEASE_YEAR]))
    year_stats = year_stats.agg(
        *sum_columns(*sums), *(bit_or(mask).alias(mask) for mask in masks)
    ).collect()
    per_trial = {
        f"movie_{moment}_{trial_id}": sum(
            col(f"{moment}_{part}") for part in trial.fit_parts
        )
        for trial_id, trial in enumerate(trials)
        for moment in ("n", "total")
    }
    summaries = {part: _summarize_part(year_stats, part, words) for part in parts}
    return per_movie.withColumns(per_trial).drop(*sums, *masks), summaries


def _summarize_part(year_stats: Sequence[Row], part: int, words: range) -> _PartSummary:
    """Aggregate one part's statistics across release years (at most 10,000 rows)."""
    ages = {
        (
            None
            if row[RELEASE_YEAR] is None
            else _FIRST_YEAR + 64 * word + bit - row[RELEASE_YEAR]
        )
        for row, word, bit in product(year_stats, words, range(64))
        if (row[f"years_{part}_{word}"] or 0) >> bit & 1
    }
    n, total = (
        sum(row[f"{moment}_{part}"] or 0 for row in year_stats)
        for moment in ("n", "total")
    )
    return _PartSummary(n, total, frozenset(level_name(AGE, value) for value in ages))


def _pooled_mean(summaries: Sequence[_PartSummary]) -> float | None:
    n = sum(summary.n for summary in summaries)
    return sum(summary.total for summary in summaries) / n if n else None


def _aggregate_hot_users(
    ratings: DataFrame,
    hot_users: DataFrame,
    movie_sums: DataFrame,
    trials: Sequence[Trial],
    means: Sequence[float | None],
    penalties: np.ndarray,
) -> HotUserSums:
    """Compute rating counts and residual sums for ``hot_users`` (fewer than four per shuffle partition).

    Movies with the same count have the same shrinkage, so they are aggregated before exploding by penalty.
    """
    hot_user_ids = np.array(
        sorted(row[USER] for row in hot_users.collect()), dtype=np.int64
    )
    counts = np.zeros((len(trials), len(hot_user_ids)), dtype=np.int64)
    sums = np.zeros((len(trials), len(penalties), len(hot_user_ids)))
    if not len(hot_user_ids):
        return hot_user_ids, counts, sums

    def build_trial_struct(trial_id: int, trial: Trial) -> Column:
        mu = lit(means[trial_id] or 0.0)
        movie_n = col(f"movie_n_{trial_id}")
        return struct(
            lit(trial_id).alias("trial"),
            col("part").isin(list(trial.fit_parts)).alias("fitted"),
            movie_n.alias("movie_n"),
            (col("total") - col("n") * mu).alias("own_sum"),
            (col("n") * (col(f"movie_total_{trial_id}") - movie_n * mu)).alias(
                "movie_sum"
            ),
        )

    residual = col("own_sum") - col("movie_sum") / (col("movie_n") + col("lam"))
    aggregated = (
        broadcast_lookup_join(ratings, USER, hot_users, "left_semi")
        .groupBy(USER, MOVIE, "part")
        .agg(count("*").alias("n"), F.sum("rating").alias("total"))
        .join(movie_sums.drop("n"), MOVIE)
        .select(
            USER,
            "n",
            inline(
                array(
                    *(
                        build_trial_struct(trial_id, trial)
                        for trial_id, trial in enumerate(trials)
                    )
                )
            ),
        )
        .where("fitted")
        .groupBy("trial", USER, "movie_n")
        .agg(*sum_columns("n", "own_sum", "movie_sum"))
        .select("*", posexplode(lit(penalties)).alias("slot", "lam"))
        .groupBy("trial", "slot", USER)
        .agg(F.sum("n"), F.sum(residual))
        .toArrow()
    )
    trial_id, penalty_index, user_id, n, total = (
        column.to_numpy() for column in aggregated.columns
    )
    user_index = np.searchsorted(hot_user_ids, user_id)
    counts[trial_id, user_index], sums[trial_id, penalty_index, user_index] = n, total
    return hot_user_ids, counts, sums


def _partition_by_user(
    ratings: DataFrame, movie_sums: DataFrame, hot_users: DataFrame
) -> DataFrame:
    """Join movie sums and features onto the ratings, then repartition and sort by user, salting hot users."""
    df = ratings.select(
        USER,
        MOVIE,
        "part",
        "rating",
        utc_year("ts").alias("rating_year"),
        *tile_columns(ratings),
    )
    df = lookup_join(df, MOVIE, movie_sums.drop("n"), counts=movie_sums).drop(TILE_COL)
    if RELEASE_YEAR in df.columns:
        df = df.withColumn(AGE, movie_age(col("rating_year")))
    salted = with_salt(df, hot_users, USER).drop(MOVIE, "rating_year")
    return salted.repartition(USER, SALT_COL).drop(SALT_COL).sortWithinPartitions(USER)


def _collect_error_totals(sums: DataFrame) -> dict[tuple[int, str, int], float]:
    """Collect the scored row count (index 0) and each penalty's squared error (from index 1) per trial and model."""
    entries = sums.select("trial", "level", posexplode("sums").alias("place", "value"))
    totals = entries.groupBy("trial", "level", "place").agg(F.sum("value")).collect()
    return defaultdict(
        float,
        {
            (trial, level, index): max(total, 0.0)
            for trial, level, index, total in totals
        },
    )
