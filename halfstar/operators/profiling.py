"""Data profiling for ratings: row counts, null counts, previews, and id ranges and cardinalities."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    bit_or,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from halfstar.functions.bits import single_bit_mask
from halfstar.functions.moments import sum_or_zero
from halfstar.operators.features import join_catalog_filtered, join_catalog
from halfstar.operators.joins import count_by_key
from halfstar.operators.ranking import top_k_rows
from halfstar.operators.reshape import summarize_by_movie_and_user, union_with_label
from halfstar.session import run_concurrently, create_local_dataframe
from halfstar.sources.scratch import materialize

_DESCRIPTION_SCHEMA = (
    "split_name string, n_rows bigint, mean_rating double, n_users bigint, min_user_id bigint, max_user_id bigint, "
    "n_movies bigint, min_movie_id bigint, max_movie_id bigint, n_genres bigint, density double"
)


def table_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the position, type, row count and null count of each column of the ratings joined to the catalog.

    Nulls are counted per movie first, so the join has one row per movie instead of one per rating.
    """
    catalog_types = movies.drop("movie_id").dtypes
    null_counts = [
        count_if(isnull(column)).alias(f"{column}_nulls") for column in ratings.columns
    ]
    joined = (
        ratings.groupBy("movie_id")
        .agg(count("*").alias("n"), *null_counts)
        .join(movies, "movie_id", "left")
    )
    totals = joined.agg(
        sum_or_zero("n").alias("n_rows"),
        *(sum_or_zero(f"{column}_nulls").alias(column) for column in ratings.columns),
        *(
            sum_or_zero(when(isnull(column), col("n"))).alias(column)
            for column, _ in catalog_types
        ),
    )
    column_profiles = [
        struct(
            lit(column).alias("column_name"),
            lit(position).alias("column_no"),
            lit(data_type).alias("data_type"),
            "n_rows",
            col(column).alias("n_null"),
        )
        for position, (column, data_type) in enumerate(
            ratings.dtypes + catalog_types, start=1
        )
    ]
    return totals.select(inline(array(*column_profiles)))


def table_preview(
    ratings: DataFrame, movies: DataFrame, num_rows: int = 10
) -> DataFrame:
    """Return the first rows by user, movie, time and rating, numbered by ``row_no`` and joined to the catalog."""
    order_by = [
        asc_nulls_last(column) for column in ("user_id", "movie_id", "ts", "rating")
    ]
    return join_catalog_filtered(
        top_k_rows(ratings, order_by, num_rows, number="row_no"), movies
    )


def user_history(ratings: DataFrame, movies: DataFrame, user_id: int) -> DataFrame:
    """Return one user's ratings joined to the catalog. The filter is pushed down to the scan.

    The rows are materialized first so that Spark knows their size. If they are few, a large catalog is scanned instead
    of shuffled.
    """
    return join_catalog(materialize(ratings.filter(col("user_id") == user_id)), movies)


def key_activity(ratings: DataFrame) -> DataFrame:
    """Return the rating count ``n`` of every movie and every user, identified by ``kind`` and ``key_id``."""
    return summarize_by_movie_and_user(
        ratings, lambda keyed_df: count_by_key(keyed_df, "key_id")
    )


def key_profile(by_movie: DataFrame, by_user: DataFrame) -> DataFrame:
    """Return the range and exact distinct count of movie and user ids. ``max_per_distinct`` measures user id sparsity.

    Each argument is the ratings, or any roll-up of them that keeps the corresponding id column.
    """
    id_aggs = [
        F.min("key_id").alias("min_id"),
        F.max("key_id").alias("max_id"),
        count("*").alias("n_distinct"),
    ]
    ids_by_kind = {
        "movie": by_movie.select("movie_id"),
        "user": by_user.select("user_id"),
    }
    profile = union_with_label(
        {
            kind: ids.toDF("key_id").distinct().agg(*id_aggs)
            for kind, ids in ids_by_kind.items()
        },
        "kind",
    )
    return profile.withColumn(
        "max_per_distinct",
        when(col("kind") == "user", try_divide("max_id", "n_distinct")),
    )


def distinct_counts(
    by_movie: DataFrame, by_user: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return one row with exact distinct counts of users, rated movies and their genre strings, and movies per user.

    Null counts as one genre string. The first two arguments are the same as for :func:`key_profile`.
    """
    num_users = by_user.select("user_id").distinct().agg(count("*")).scalar()
    by_genres = (
        by_movie.select("movie_id")
        .distinct()
        .join(movies, "movie_id", "left")
        .groupBy("genres")
        .count()
    )
    counts = by_genres.agg(
        sum_or_zero("count").alias("n_movies"), count("*").alias("n_genres")
    )
    ratio = try_divide("n_movies", "n_users")
    return counts.select(num_users.alias("n_users"), "*").withColumn(
        "movies_per_user", ratio
    )


def describe_splits(
    parts: Sequence[DataFrame], splits: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Return one row per split with its row count, mean rating, id ranges, exact distinct counts and matrix density.

    Each split lists the indices of the ``parts`` (ratings with their ``genres``) that it unions. The parts containing
    a value are tracked in a bitmask, so overlapping splits need no extra shuffle.
    """
    combined = union_with_label(dict(enumerate(parts)), "part").withColumn(
        "parts", single_bit_mask(col("part"))
    )
    overlap_masks = {
        name: col("parts").bitwiseAND(sum(1 << part for part in indices))
        for name, indices in splits.items()
    }
    split_names = array_compact(
        array(*(when(mask > 0, name) for name, mask in overlap_masks.items()))
    )

    def aggregate_by_split(df: DataFrame, *aggs: Column) -> dict[str, list]:
        aggregated = (
            df.withColumn("split_name", explode(split_names))
            .groupBy("split_name")
            .agg(*aggs)
        )
        return {name: values for name, *values in aggregated.collect()}

    def compute_key_stats(*keys: str) -> dict[str, list]:
        distinct_keys = combined.groupBy(*keys).agg(bit_or("parts").alias("parts"))
        return aggregate_by_split(
            distinct_keys, count("*"), F.min(keys[0]), F.max(keys[0])
        )

    totals = combined.groupBy("parts").agg(
        count("*").alias("n"), F.sum("rating").alias("total")
    )
    key_sets = [["user_id"], ["movie_id"], ["genres"], ["user_id", "movie_id"]]
    rating_stats, *key_stats = run_concurrently(
        combined.sparkSession,
        partial(aggregate_by_split, totals, F.sum("n"), F.sum("total") / F.sum("n")),
        *(partial(compute_key_stats, *keys) for keys in key_sets),
    )
    summary_rows = []
    for name in splits:
        users, movies, genres, pairs = (
            stats.get(name, (0, None, None)) for stats in key_stats
        )
        density = pairs[0] / (users[0] * movies[0]) if pairs[0] else None
        summary_rows.append(
            (
                name,
                *rating_stats.get(name, (0, None)),
                *users,
                *movies,
                genres[0],
                density,
            )
        )
    return create_local_dataframe(
        combined.sparkSession, summary_rows, _DESCRIPTION_SCHEMA
    )
