"""Per-user rating statistics and bot detection."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from halfstar.functions.moments import (
    MOMENT_COLUMNS,
    mean,
    standard_deviation,
    sum_or_zero,
    sum_columns,
)
from halfstar.functions.times import minute_start, utc_date
from halfstar.operators.joins import lookup_join
from halfstar.operators.summaries import as_moments, roll_up
from halfstar.sources.scratch import materialize

# Minimum number of ratings by one account within a minute that counts as a burst.
BURST_SIZE = 10


@dataclass(frozen=True)
class BotDetectionRule:
    """Thresholds for flagging suspected bots. People vary their ratings, so repeating one value is the main signal.

    Speed alone is not enough: shared accounts and imported histories are fast too. It only lowers the thresholds.

    Attributes:
        min_ratings: Accounts with fewer ratings are never flagged.
        min_top_share: Minimum share of the most frequent rating value to flag an account that rates in bursts.
        min_burst_share: Minimum share of ratings within bursts for an account to count as rating in bursts.
        burst_size: Minimum number of ratings per minute that counts as a burst.
        slow_min_ratings: Minimum number of ratings to flag an account without bursts.
        slow_min_top_share: Minimum share of the most frequent rating value to flag an account without bursts.
    """

    min_ratings: int = 20
    min_top_share: float = 0.8
    min_burst_share: float = 0.25
    burst_size: int = BURST_SIZE
    slow_min_ratings: int = 50
    slow_min_top_share: float = 0.95


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Return each user's ``n``, ``mean_rating``, ``sd_rating`` and ``top_share`` (share of their most frequent rating)."""
    by_user_and_rating = roll_up(as_moments(ratings), "user_id", "rating")
    return (
        by_user_and_rating.groupBy("user_id")
        .agg(*sum_columns(*MOMENT_COLUMNS), F.max("n").alias("top_n"))
        .select(
            "user_id",
            "n",
            mean().alias("mean_rating"),
            standard_deviation().alias("sd_rating"),
            (col("top_n") / col("n")).alias("top_share"),
        )
    )


def minute_activity(ratings: DataFrame) -> DataFrame:
    """Return the count, minimum and maximum of each user's ratings per ``minute_start``. Supports streaming input."""
    return ratings.groupBy("user_id", minute_start("ts").alias("minute_start")).agg(
        count("*").alias("n"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def rater_profile(ratings: DataFrame) -> DataFrame:
    """Return per-user rating stats, distinct movies, peak ratings per UTC day and mean absolute deviation from movie means.

    Each metric is pre-aggregated by user and rating, day or movie, which spreads a hot account across many tasks.
    """
    daily_counts = ratings.groupBy("user_id", utc_date("ts")).count()
    peak_daily_counts = daily_counts.groupBy("user_id").agg(
        F.max("count").alias("busiest_day_n")
    )

    movie_moments = materialize(roll_up(as_moments(ratings), "movie_id"))
    movie_means = movie_moments.select("movie_id", mean().alias("consensus"))
    with_means = lookup_join(
        ratings.select("user_id", "movie_id", "rating"),
        "movie_id",
        movie_means,
        counts=movie_moments,
    )
    deviations = (
        with_means.groupBy("user_id", "movie_id")
        .agg(
            count("*").alias("n"),
            F.sum(F.abs(col("rating") - col("consensus"))).alias("gap"),
        )
        .groupBy("user_id")
        .agg(
            count("*").alias("n_movies"), (F.sum("gap") / F.sum("n")).alias("mean_gap")
        )
    )
    profile = (
        user_rating_stats(ratings)
        .join(peak_daily_counts, "user_id")
        .join(deviations, "user_id")
    )
    return profile.select(
        "user_id",
        "n",
        "n_movies",
        "mean_rating",
        "sd_rating",
        "top_share",
        "busiest_day_n",
        "mean_gap",
    )


def detect_bots(
    ratings: DataFrame, rule: BotDetectionRule = BotDetectionRule()
) -> DataFrame:
    """Return one row per suspected bot, with its metrics and a ``reason``: ``same_rating_in_bursts`` or ``same_rating``.

    Bursts are measured only for accounts that mostly repeat one rating, so the full table is never grouped by minute.
    """
    is_repetitive = (col("n") >= rule.min_ratings) & (
        col("top_share") >= min(rule.min_top_share, rule.slow_min_top_share)
    )
    candidates = materialize(user_rating_stats(ratings).filter(is_repetitive))

    candidate_ratings = lookup_join(
        ratings, "user_id", candidates.select("user_id"), how="inner"
    )
    num_burst_ratings = sum_or_zero(when(col("n") >= rule.burst_size, col("n")))
    burst_stats = (
        minute_activity(candidate_ratings)
        .groupBy("user_id")
        .agg(
            (num_burst_ratings / F.sum("n")).alias("burst_share"),
            F.max("n").alias("busiest_minute_n"),
        )
    )

    matches_burst_rule = (col("top_share") >= rule.min_top_share) & (
        col("burst_share") >= rule.min_burst_share
    )
    matches_slow_rule = (col("top_share") >= rule.slow_min_top_share) & (
        col("n") >= rule.slow_min_ratings
    )
    reason = when(matches_burst_rule, "same_rating_in_bursts").when(
        matches_slow_rule, "same_rating"
    )
    return (
        candidates.join(burst_stats, "user_id")
        .withColumn("reason", reason)
        .filter(isnotnull("reason"))
    )
