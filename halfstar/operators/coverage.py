"""Key overlap checks between training and test data, used to detect cold-start rows and data leakage."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, bool_or, col, count, when

from halfstar.functions.moments import sum_or_zero, sum_columns
from halfstar.functions.ratings import is_valid
from halfstar.operators.features import join_catalog
from halfstar.operators.joins import count_by_key, lookup_join
from halfstar.operators.reshape import union_with_label
from halfstar.schema import RATING_COLUMNS
from halfstar.session import run_concurrently, create_local_dataframe
from halfstar.sources.scratch import materialize

_KNOWN_FLAG_BY_KEY = {"user_id": "user_known", "movie_id": "movie_known"}

_AUDIT_SCHEMA = (
    "split_name string, n_rows bigint, n_valid bigint, mean_rating double, "
    "n_new_user bigint, n_new_movie bigint, n_same_pair bigint, n_same_row bigint"
)


def flag_known_keys(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Add ``user_known`` and ``movie_known``, flagging whether each key appears anywhere in ``reference_df``.

    Nearly all keys are known, so the join is against the unknown keys. That set is often small enough to broadcast,
    which avoids shuffling ``df``.
    """
    all_keys = union_with_label(
        {
            "base": reference_df.select(*_KNOWN_FLAG_BY_KEY),
            "rows": df.select(*_KNOWN_FLAG_BY_KEY),
        },
        "source",
    )

    def find_unknown_keys(key: str) -> DataFrame:
        key_flags = all_keys.groupBy(key).agg(
            bool_or(col("source") == "base").alias(_KNOWN_FLAG_BY_KEY[key])
        )
        return materialize(key_flags.filter(~col(_KNOWN_FLAG_BY_KEY[key])))

    flagged_df = df
    for key, unknown_keys in zip(
        _KNOWN_FLAG_BY_KEY,
        run_concurrently(
            df.sparkSession,
            *(partial(find_unknown_keys, key) for key in _KNOWN_FLAG_BY_KEY),
        ),
    ):
        flagged_df = lookup_join(
            flagged_df, key, unknown_keys, counts=count_by_key(df, key)
        )
    return flagged_df.fillna(True, list(_KNOWN_FLAG_BY_KEY.values()))


def is_covered() -> Column:
    """Return a predicate for rows from :func:`flag_known_keys` with both a known user and a known movie."""
    return col("user_known") & col("movie_known")


def scorable_ratings(test: DataFrame, train: DataFrame) -> DataFrame:
    """Return the test ratings whose user and movie both appear in the training set, preserving duplicates."""
    return flag_known_keys(test, train).filter(is_covered()).select(*test.columns)


def cold_start_ratings(
    test: DataFrame, train: DataFrame, movies: DataFrame
) -> DataFrame:
    """Return the test ratings whose user or movie is unseen in training, with ``title`` and the known-key flags."""
    cold_start_df = materialize(flag_known_keys(test, train).filter(~is_covered()))
    return join_catalog(cold_start_df, movies.drop("genres")).select(
        *test.columns, "title", "user_known", "movie_known"
    )


def split_audit(splits: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per split with its row counts, mean rating and overlap with the valid rows of all earlier splits.

    ``n_new_user`` and ``n_new_movie`` count rows whose key is absent from earlier splits. ``n_same_pair`` counts rows
    matching an earlier split on user and movie, and ``n_same_row`` on all four rating columns. These metrics are null
    for the first split. They are computed by aggregating the union of the splits, which avoids join skew from hot keys.
    """
    spark = next(iter(splits.values())).sparkSession
    ratings = union_with_label(dict(enumerate(splits.values())), "split_no")
    valid_rating = when(is_valid(), col("rating"))
    split_stats = ratings.groupBy("split_no").agg(
        count("*"), count(valid_rating), avg(valid_rating)
    )

    count_columns = [f"rows_{split_no}" for split_no in range(len(splits))]
    indicators_df = ratings.filter(is_valid()).withColumns(
        {
            column: (col("split_no") == split_no).cast("bigint")
            for split_no, column in enumerate(count_columns)
        }
    )
    by_user = _count_overlaps(
        indicators_df,
        count_columns,
        {"row": RATING_COLUMNS, "pair": ["user_id", "movie_id"], "user": ["user_id"]},
    )
    by_movie = _count_overlaps(indicators_df, count_columns, {"movie": ["movie_id"]})

    stats_rows, user_overlaps, movie_overlaps = run_concurrently(
        spark, split_stats.collect, by_user.first, by_movie.first
    )
    stats_by_split = {split_no: stats for split_no, *stats in stats_rows}
    overlap_counts = user_overlaps.asDict() | movie_overlaps.asDict()

    audit_rows = []
    for split_no, name in enumerate(splits):
        n_rows, n_valid, mean_rating = stats_by_split.get(split_no, (0, 0, None))
        overlap_metrics = [None] * 4
        if split_no:
            n_same_user, n_same_movie, n_same_pair, n_same_row = (
                overlap_counts[f"{level}_{split_no}"]
                for level in ("user", "movie", "pair", "row")
            )
            overlap_metrics = [
                n_valid - n_same_user,
                n_valid - n_same_movie,
                n_same_pair,
                n_same_row,
            ]
        audit_rows.append((name, n_rows, n_valid, mean_rating, *overlap_metrics))
    return create_local_dataframe(spark, audit_rows, _AUDIT_SCHEMA)


def _count_overlaps(
    df: DataFrame,
    count_columns: Sequence[str],
    keys_by_level: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Count each split's rows whose keys appear in an earlier split, as one row of ``<level>_<split_no>`` columns.

    Levels must be ordered from finest to coarsest grain, because each is rolled up from the previous one.
    """
    rollup_df, overlap_columns = df, []
    for level, keys in keys_by_level.items():
        overlap_exprs = {
            f"{level}_{split_no}": when(
                sum(map(col, count_columns[:split_no])) > 0,
                col(count_columns[split_no]),
            )
            for split_no in range(1, len(count_columns))
        }
        rollup_df = (
            rollup_df.groupBy(*keys)
            .agg(*sum_columns(*count_columns, *overlap_columns))
            .withColumns(overlap_exprs)
        )
        overlap_columns += overlap_exprs
    return rollup_df.agg(
        *(sum_or_zero(column).alias(column) for column in overlap_columns)
    )
