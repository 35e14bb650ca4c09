"""Helpers for unioning DataFrames."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from halfstar.schema import ID_COLUMN_BY_KIND


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame] | Mapping[int, DataFrame], label_col: str
) -> DataFrame:
    """Union DataFrames, adding a first column ``label_col`` with the mapping key of each row's source DataFrame."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def summarize_by_movie_and_user(
    ratings: DataFrame, summarize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``summarize`` once with movie and once with user as ``key_id``, and union the results, labeled by ``kind``."""
    keyed_dfs = {
        kind: ratings.withColumn("key_id", col(id_col))
        for kind, id_col in ID_COLUMN_BY_KIND.items()
    }
    return union_with_label(
        {kind: summarize(df) for kind, df in keyed_dfs.items()}, "kind"
    )
