"""Trend lines for the standard charts: mean rating against movie age, time and popularity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from halfstar.functions.times import midnight_seconds
from halfstar.operators.local_regression import local_trend
from halfstar.operators.spline import spline_trend
from halfstar.operators.summaries import mean_by_age, monthly_mean, movie_popularity

GRID_SIZE = 80


def age_trend(
    moments: DataFrame, movies: DataFrame, grid_size: int = GRID_SIZE
) -> DataFrame:
    """Fit a local regression of mean rating on movie age, excluding null ages."""
    return local_trend(
        _to_xy_points(mean_by_age(moments, movies), col("age")), grid_size
    )


def monthly_trend(moments: DataFrame, grid_size: int = GRID_SIZE) -> DataFrame:
    """Fit a local regression to the monthly mean ratings, with ``x`` in Unix epoch seconds."""
    return local_trend(
        _to_xy_points(monthly_mean(moments), midnight_seconds("month_start")), grid_size
    )


def popularity_trend(
    moments: DataFrame, movies: DataFrame, grid_size: int = GRID_SIZE
) -> DataFrame:
    """Fit a spline of per-movie mean rating against ratings per year."""
    return spline_trend(
        _to_xy_points(movie_popularity(moments, movies), col("rate")), grid_size
    )


def _to_xy_points(means_df: DataFrame, x: Column) -> DataFrame:
    return means_df.select(
        x.cast("double").alias("x"), col("mean_rating").alias("y")
    ).filter(isnotnull("x"))
