"""Streaming inference and error monitoring for a static model.

Each micro-batch is scored as a regular DataFrame, so large effect tables and user skew are handled as in batch jobs.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, try_divide

from halfstar.functions.moments import sum_columns
from halfstar.functions.ratings import is_valid
from halfstar.functions.times import nearest_month
from halfstar.models.additive import AdditiveModel
from halfstar.models.requests import answer_requests
from halfstar.sources.output import OutputFolder
from halfstar.streaming.deduplication import deduplicate_stream
from halfstar.streaming.sinks import StreamJob, append_sink, incremental_aggregate_sink


def serve_requests(
    model: AdditiveModel,
    requests: DataFrame,
    movies: DataFrame,
    output: OutputFolder,
    interval: str | None = None,
) -> StreamJob:
    """Append one row per request to ``predictions``, deduplicating retries no matter how late they arrive."""
    new_requests = deduplicate_stream(requests, ["request_id"])
    return append_sink(
        new_requests,
        output,
        "predictions",
        interval,
        partial(answer_requests, model, movies=movies),
    )


def monitor_error(
    model: AdditiveModel,
    ratings: DataFrame,
    output: OutputFolder,
    interval: str | None = None,
    movies: DataFrame | None = None,
) -> StreamJob:
    """Maintain ``monthly_error`` and expose valid and scored row counts and ``rmse`` by nearest month start."""

    def aggregate_monthly_errors(batch_df: DataFrame) -> DataFrame:
        error = col("rating") - col("prediction")
        by_month = model.predict(batch_df, movies).groupBy(
            nearest_month("ts").alias("month_start")
        )
        return by_month.agg(
            count("*").alias("n_rows"),
            count(error).alias("n_scored"),
            F.sum(error * error).alias("squared_error"),
        )

    def merge_monthly_errors(monthly_df: DataFrame) -> DataFrame:
        return monthly_df.groupBy("month_start").agg(
            *sum_columns("n_rows", "n_scored", "squared_error")
        )

    valid_ratings = ratings.filter(is_valid())
    job = incremental_aggregate_sink(
        valid_ratings,
        aggregate_monthly_errors,
        merge_monthly_errors,
        ["month_start"],
        output,
        "monthly_error",
        interval,
    )
    rmse = sqrt(try_divide("squared_error", "n_scored"))
    return job.viewed_as(
        lambda monthly_df: monthly_df.withColumn("rmse", rmse).drop("squared_error")
    )
