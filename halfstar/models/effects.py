"""Model factors, their effect tables, and helpers for joining effects to ratings.

An effect table has one row per factor level: the level, its rating count ``n`` and its ``effect``. For catalog
factors, null is treated as a regular level.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from halfstar.functions.moments import sum_columns
from halfstar.operators.features import movie_age, movie_features
from halfstar.operators.joins import (
    TILE_COL,
    broadcast_lookup_join,
    lookup_join,
    tile_columns,
)

MOVIE, USER = TWO_FACTORS = ("movie_id", "user_id")
GENRES, AGE, RELEASE_YEAR = CATALOG_FACTORS = ("genres", "age", "release_year")
FIVE_FACTORS = TWO_FACTORS + CATALOG_FACTORS

# A release year has four digits, so these factors have at most about 10,000 levels and are always broadcast.
BOUNDED_FACTORS = (AGE, RELEASE_YEAR)


def effect_column(factor: str) -> str:
    """Return the name of a factor's effect column, such as ``movie_effect``."""
    return f"{factor.removesuffix('_id')}_effect"


def count_column_name(factor: str) -> str:
    """Return the name of a factor's rating count column, such as ``movie_n``."""
    return f"{factor.removesuffix('_id')}_n"


def effect_sum(factors: Iterable[str], unseen: float | None = None) -> Column:
    """Sum the effect columns of ``factors``, replacing nulls with ``unseen``."""
    return sum(
        (coalesce(effect_column(factor), lit(unseen)) for factor in factors), lit(0.0)
    )


def needs_catalog(factors: Iterable[str], df: DataFrame) -> bool:
    """Return whether any catalog factor in ``factors`` is missing from ``df``."""
    return any(
        factor in CATALOG_FACTORS and factor not in df.columns for factor in factors
    )


def join_factor_table(
    df: DataFrame, factor: str, table: DataFrame, counts: DataFrame | None
) -> DataFrame:
    """Join a lookup table with one row per factor level onto ``df``."""
    if factor in BOUNDED_FACTORS:
        return broadcast_lookup_join(df, factor, table, null_matches=True)
    return lookup_join(
        df, factor, table, counts=counts, null_matches=factor in CATALOG_FACTORS
    )


def attach_effects(
    df: DataFrame,
    effects: Mapping[str, DataFrame],
    counts: Mapping[str, DataFrame],
    movies: DataFrame | None,
    with_counts: bool = False,
) -> DataFrame:
    """Join each factor's effect onto ``df``, leaving it null for unseen levels.

    Args:
        counts: Approximate row counts per level of each factor, used to detect hot keys.
        movies: If given, the catalog factors are also joined, in the same shuffle as the movie effects. ``df`` must
            then have a ``rating_year`` column.
        with_counts: Whether to include each effect's rating count, such as ``movie_n``.
    """
    lookups = {}
    for factor, table in effects.items():
        renames = {"effect": effect_column(factor), "n": count_column_name(factor)}
        lookups[factor] = (
            table if with_counts else table.drop("n")
        ).withColumnsRenamed(renames)

    # Join user effects first to keep the catalog columns out of the shuffle by user.
    user_columns = (
        [name for name in lookups[USER].columns if name != USER]
        if USER in lookups
        else []
    )
    if movies is not None and USER in lookups:
        df = join_factor_table(df, USER, lookups.pop(USER), counts.get(USER))

    movie_lookups = [lookups.pop(MOVIE)] if MOVIE in lookups else []
    if movies is None:
        df = lookup_join(df, MOVIE, *movie_lookups, counts=counts.get(MOVIE))
    else:
        df = lookup_join(
            df,
            MOVIE,
            movie_features(movies).drop("title"),
            *movie_lookups,
            counts=counts.get(MOVIE),
        )
        df = df.withColumn(AGE, movie_age(col("rating_year")))

    # Tiled rows must be joined on user before a join with a large genres table can repartition them.
    for factor, table in sorted(lookups.items(), key=lambda entry: entry[0] != USER):
        df = join_factor_table(df, factor, table, counts.get(factor))
    return df.select(
        *(name for name in df.columns if name not in user_columns), *user_columns
    )


def aggregate_residuals(
    groups: DataFrame,
    effects: Mapping[str, DataFrame],
    by: Sequence[str],
    movies: DataFrame | None,
) -> DataFrame:
    """Subtract ``effects`` from pre-aggregated ratings (``n``, ``total``) and sum the residuals over the keys ``by``.

    Unless grouping by user, user effects are subtracted first and the result is aggregated by movie and year. The
    remaining joins then scale with the number of movies rather than the number of ratings.
    """
    if not needs_catalog([*effects, *by], groups):
        return _aggregate_totals(_subtract(groups, effects), by)
    if USER in by:
        return _aggregate_totals(_subtract(groups, effects, movies), by)
    catalog_effects = {
        factor: table for factor, table in effects.items() if factor in CATALOG_FACTORS
    }
    return _aggregate_totals(
        _subtract(
            _residuals_by_movie_and_year(groups, effects, movies), catalog_effects
        ),
        by,
    )


def _residuals_by_movie_and_year(
    groups: DataFrame, effects: Mapping[str, DataFrame], movies: DataFrame
) -> DataFrame:
    """Return residuals after user and movie effects, per movie and rating year, with the catalog factors joined.

    Tiles are aggregated locally, so their sums are shuffled only for the join. A movie has at most 69 rows per tile,
    or in total for untiled input, so there are no hot keys.
    """
    if USER in effects:
        groups = _subtract(groups, {USER: effects[USER]})
    totals = _aggregate_totals(
        groups, [*tile_columns(groups), MOVIE, "rating_year"]
    ).join(movie_features(movies), MOVIE, "left")
    if MOVIE in effects:
        residual = col("total") - col("n") * col("effect")
        totals = (
            totals.join(effects[MOVIE].drop("n"), MOVIE)
            .withColumn("total", residual)
            .drop("effect")
        )
    return totals.withColumn(AGE, movie_age(col("rating_year")))


def _subtract(
    groups: DataFrame, effects: Mapping[str, DataFrame], movies: DataFrame | None = None
) -> DataFrame:
    joined = attach_effects(groups, effects, counts=effects, movies=movies)
    return (
        joined.withColumn("total", col("total") - col("n") * effect_sum(effects))
        if effects
        else joined
    )


def _aggregate_totals(groups: DataFrame, by: Sequence[str]) -> DataFrame:
    return groups.groupBy(*by).agg(*sum_columns("n", "total"))
