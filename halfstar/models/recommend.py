"""Generate top-k recommendations without a user-movie cross join, and evaluate them with ranking metrics.

A user's effect shifts all of their predictions equally, so every user has the same movie ranking, except where rounding
breaks near ties differently. A movie's *tier* is the number of movies that outrank it for every user. If a user has
rated r of those, the movie can reach their top k only if its tier is below k + r, so only these candidates are ranked.
The result is exact for any k and any user, even one who has rated nearly every movie.
"""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    element_at,
    explode,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    row_number,
    sequence,
    size,
    struct,
    try_divide,
    when,
)

from halfstar.functions.moments import sum_or_zero
from halfstar.models.additive import AdditiveModel
from halfstar.models.effects import MOVIE, USER, attach_effects, effect_sum
from halfstar.operators.joins import count_by_key, lookup_join
from halfstar.operators.ranking import quantize_score, with_global_row_number
from halfstar.operators.reshape import union_with_label
from halfstar.operators.summaries import CURRENT_YEAR
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize

MIN_RELEVANT_RATING = 4.0

# The top k + CANDIDATE_MARGIN tiers provide enough candidates for most users.
CANDIDATE_MARGIN = 64
TIERS_PER_ROW = 4096


def recommend(
    model: AdditiveModel,
    ratings: DataFrame,
    movies: DataFrame,
    k: int = 10,
    year: int = CURRENT_YEAR,
) -> DataFrame:
    """Return each user's top ``k`` unrated movies by predicted rating in ``year``, for users and movies in the model.

    Returns ``user_id``, ``rank_no``, ``movie_id`` and ``prediction``. Predictions equal to nine decimals are ordered by
    ascending movie id, and an unseen age contributes zero. ``ratings`` must be the model's training data.
    """
    return top_k_unrated(
        _movie_scores(model, movies, year), model.effects[USER], ratings, k
    )


def top_k_unrated(
    scores: DataFrame, users: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """Rank unrated movies as in :func:`recommend`, predicting the movie's ``score`` plus the user's ``effect``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    tiers = materialize(_build_score_tiers(scores))
    rated = ratings.select(USER, MOVIE)
    top_tiers = materialize(tiers.filter(col("tier") < k + CANDIDATE_MARGIN))
    rated_in_top = lookup_join(
        rated, MOVIE, top_tiers.select(inline("movies")).select(MOVIE), how="inner"
    )
    seen = rated_in_top.groupBy(USER).agg(collect_set(MOVIE).alias("seen"))
    user_history = users.select(USER, "effect").join(seen, USER, "left")
    user_history = materialize(
        user_history.withColumn("seen", coalesce("seen", array()))
    )
    is_heavy_user = size("seen") > CANDIDATE_MARGIN

    # Repartition before exploding, while there is one row per user, so ranking needs no extra shuffle.
    tier = explode(sequence(lit(0), k + size("seen") - 1))
    candidates = _explode_tier_movies(
        user_history.filter(~is_heavy_user).repartition(USER).withColumn("tier", tier),
        top_tiers,
    )
    top_k = _top_k_per_user(candidates.filter(~array_contains("seen", col(MOVIE))), k)
    heavy_users = user_history.filter(is_heavy_user).drop("seen")
    if heavy_users.isEmpty():
        return top_k
    return top_k.unionByName(
        _top_k_per_user(
            _heavy_user_candidates(materialize(heavy_users), rated, tiers, k), k
        )
    )


def evaluate_recommendations(
    model: AdditiveModel,
    ratings: DataFrame,
    holdout: DataFrame,
    movies: DataFrame,
    k: int = 10,
    liked_from: float = MIN_RELEVANT_RATING,
) -> DataFrame:
    """Evaluate the model's recommendations and a popularity baseline against ``holdout``.

    A holdout movie is relevant if the user rated it at least ``liked_from`` and had not rated it before. Only users in
    the model with a relevant movie are evaluated, and a hit is a relevant recommendation. Returns, per ``recommender``,
    the counts of evaluated users, hits and distinct recommended movies, and the users' mean precision, recall and NDCG.
    """
    positives = (
        holdout.filter(col("rating") >= liked_from).select(USER, MOVIE).distinct()
    )
    relevant = materialize(
        positives.join(
            ratings.select(USER, MOVIE).distinct(), [USER, MOVIE], "left_anti"
        )
    )
    eval_users = materialize(
        count_by_key(relevant, USER).join(model.effects[USER].drop("n"), USER)
    )
    ground_truth = lookup_join(
        relevant, USER, eval_users.drop("effect"), how="inner", counts=eval_users
    )
    n_users = lit(eval_users.count()).cast("bigint")

    ideal_dcg_by_rank = lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    ideal_dcg = element_at(
        ideal_dcg_by_rank, when(col("n") > k, k).otherwise(col("n")).cast("int")
    )
    metric_sums = {
        "precision": count("n") / k,
        "recall": sum_or_zero(1 / col("n")),
        "ndcg": sum_or_zero(
            when(isnotnull("n"), 1 / log2(col("rank_no") + 1) / ideal_dcg)
        ),
    }

    def evaluate(scores: DataFrame, users: DataFrame) -> DataFrame:
        labeled = top_k_unrated(scores, users, ratings, k).join(
            ground_truth, [USER, MOVIE], "left"
        )
        counts = (
            n_users.alias("n_users"),
            count("n").alias("n_hits"),
            count_distinct(MOVIE).alias("n_movies"),
        )
        means = (
            try_divide(total, n_users).alias(f"{name}_at_{k}")
            for name, total in metric_sums.items()
        )
        return labeled.agg(*counts, *means)

    popularity = model.effects[MOVIE].select(
        MOVIE, col("n").cast("double").alias("score")
    )
    model_metrics, baseline_metrics = run_concurrently(
        ratings.sparkSession,
        lambda: evaluate(_movie_scores(model, movies, CURRENT_YEAR), eval_users),
        lambda: evaluate(popularity, eval_users.withColumn("effect", lit(0.0))),
    )
    return union_with_label(
        {"five_factor": model_metrics, "most_rated": baseline_metrics}, "recommender"
    )


def _movie_scores(model: AdditiveModel, movies: DataFrame, year: int) -> DataFrame:
    """Return each fitted movie's ``score``: its predicted rating for an average user."""
    effects = {
        factor: table for factor, table in model.effects.items() if factor != USER
    }
    fitted_movies = effects[MOVIE].select(MOVIE, lit(year).alias("rating_year"))
    score = model.mu_column() + effect_sum(effects, unseen=0.0)
    return attach_effects(fitted_movies, effects, counts=effects, movies=movies).select(
        MOVIE, score.alias("score")
    )


def _build_score_tiers(scores: DataFrame) -> DataFrame:
    """Group scored ``movies`` by ``tier``. A tier holds several movies only when distinct scores nearly tie.

    A movie is always outranked by those with an equal score and a lower id, and those three or more rounding units higher.
    """
    ranked = with_global_row_number(scores, [desc("score"), MOVIE], "place")
    score_groups = ranked.groupBy("score").agg(
        F.min("place").alias("first"), count("*").alias("n")
    )
    bucket = quantize_score("score")
    nearby_buckets = score_groups.select(
        explode(array(bucket, bucket - 1, bucket - 2)).alias("unit"), "first"
    )
    higher_counts = nearby_buckets.groupBy("unit").agg(
        (F.min("first") - 1).alias("above")
    )
    offsets = materialize(score_groups.join(higher_counts, bucket == col("unit")))
    with_offsets = lookup_join(
        ranked, "score", offsets.select("score", "first", "above"), counts=offsets
    )
    tier = (col("above") + col("place") - col("first")).alias("tier")
    return with_offsets.groupBy(tier).agg(
        collect_list(struct(MOVIE, "score")).alias("movies")
    )


def _explode_tier_movies(user_tiers: DataFrame, tiers: DataFrame) -> DataFrame:
    """Explode each row into one row per movie in its ``tier``."""
    return lookup_join(user_tiers, "tier", tiers, how="inner").select(
        *user_tiers.columns, inline("movies")
    )


def _heavy_user_candidates(
    heavy_users: DataFrame, rated: DataFrame, tiers: DataFrame, k: int
) -> DataFrame:
    """Generate candidates for users who have rated many top-tier movies, adding one tier per rated movie."""
    heavy_rated = materialize(
        lookup_join(rated, USER, heavy_users.select(USER), how="inner").distinct()
    )
    last_tier = k + col("n") - 1
    start = col("start")
    starts = explode(sequence(lit(0), last_tier, lit(TIERS_PER_ROW)))
    chunks = (
        heavy_users.join(count_by_key(heavy_rated, USER), USER)
        .withColumn("start", starts)
        .repartition(USER, "start")
    )
    user_tiers = chunks.withColumn(
        "tier", explode(sequence(start, least(start + (TIERS_PER_ROW - 1), last_tier)))
    )
    return _explode_tier_movies(user_tiers, tiers).join(
        heavy_rated, [USER, MOVIE], "left_anti"
    )


def _top_k_per_user(candidates: DataFrame, k: int) -> DataFrame:
    """Keep each user's top ``k`` candidates. Spark applies the limit before any shuffle, so no task receives them all."""
    window = Window.partitionBy(USER).orderBy(
        quantize_score("prediction").desc(), MOVIE
    )
    predicted = candidates.withColumn("prediction", col("score") + col("effect"))
    ranked = predicted.select(
        USER, row_number().over(window).alias("rank_no"), MOVIE, "prediction"
    )
    return ranked.filter(col("rank_no") <= k)
