"""Compute movie effects from per-movie counts and totals, which can be updated incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from halfstar.functions.moments import mean, shrunk_effect, sum_columns


def aggregate_movie_totals(ratings: DataFrame) -> DataFrame:
    """Return the count ``n`` and sum ``total`` of each movie's non-null ratings. Supports streaming input."""
    return ratings.groupBy("movie_id").agg(
        count("rating").alias("n"), F.sum("rating").alias("total")
    )


def effects_from_totals(totals: DataFrame, penalty: float) -> DataFrame:
    """Replace each movie's ``total`` with its regularized ``effect`` and the global mean ``mu``."""
    mu = totals.agg(*sum_columns("n", "total")).select(mean()).scalar()
    return totals.withColumns({"effect": shrunk_effect(mu, penalty), "mu": mu}).drop(
        "total"
    )
