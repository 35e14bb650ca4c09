"""Tests that every query with a SQL equivalent returns the same result as DuckDB.

Each query runs on the sample tables, and on the skewed edge-case tables with broadcasts disabled to mimic a real cluster.
"""

from concurrent.futures import ThreadPoolExecutor
from itertools import product
from operator import itemgetter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from halfstar.queries import (
    effects,
    effects_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    profiling,
    profiling_sql,
    serving,
    serving_sql,
    splitting,
    splitting_sql,
    upkeep,
    upkeep_sql,
)
from halfstar.sources.scratch import materialize
from tests.comparison import assert_same_table, run_sql

SQL_BY_QUERY = {
    profiling.table_profile: profiling_sql.TABLE_PROFILE,
    profiling.table_preview: profiling_sql.TABLE_PREVIEW,
    profiling.user_history: profiling_sql.USER_HISTORY,
    profiling.rating_features: profiling_sql.RATING_FEATURES,
    profiling.rated_titles: profiling_sql.RATED_TITLES,
    profiling.key_activity: profiling_sql.KEY_ACTIVITY,
    profiling.key_profile: profiling_sql.KEY_PROFILE,
    profiling.distinct_counts: profiling_sql.DISTINCT_COUNTS,
    profiling.approx_heavy_keys: profiling_sql.HEAVY_KEYS,
    profiling.pivot_top_movies: profiling_sql.PIVOT_TOP_MOVIES,
    profiling.rater_profile: profiling_sql.RATER_PROFILE,
    profiling.detect_bots: profiling_sql.DETECT_BOTS,
    exploration.exploratory_report: exploration_sql.EXPLORATORY_REPORT,
    exploration.numeric_summary: exploration_sql.NUMERIC_SUMMARY,
    exploration.rating_dispersion: exploration_sql.RATING_DISPERSION,
    exploration.rating_distribution: exploration_sql.RATING_DISTRIBUTION,
    exploration.genre_error_bars: exploration_sql.GENRE_ERROR_BARS,
    exploration.short_genre_counts: exploration_sql.SHORT_GENRE_COUNTS,
    exploration.short_genre_error_bars: exploration_sql.SHORT_GENRE_ERROR_BARS,
    exploration.short_genre_stats: exploration_sql.SHORT_GENRE_STATS,
    exploration.genre_name_stats: exploration_sql.GENRE_NAME_STATS,
    exploration.mean_by_age: exploration_sql.MEAN_BY_AGE,
    exploration.monthly_mean: exploration_sql.MONTHLY_MEAN,
    exploration.movie_popularity: exploration_sql.MOVIE_POPULARITY,
    exploration.id_histograms: exploration_sql.ID_HISTOGRAMS,
    exploration.rating_histogram: exploration_sql.RATING_HISTOGRAM,
    exploration.activity_histograms: exploration_sql.ACTIVITY_HISTOGRAMS,
    exploration.activity_log_histograms: exploration_sql.ACTIVITY_LOG_HISTOGRAMS,
    splitting.stratified_split: splitting_sql.STRATIFIED_SPLIT,
    splitting.covered_split: splitting_sql.COVERED_SPLIT,
    splitting.nested_split: splitting_sql.NESTED_SPLIT,
    splitting.scorable_ratings: splitting_sql.SCORABLE_RATINGS,
    splitting.cold_start_ratings: splitting_sql.COLD_START_RATINGS,
    splitting.split_audit: splitting_sql.SPLIT_AUDIT,
    effects.movie_effects: effects_sql.MOVIE_EFFECTS,
    effects.user_effects: effects_sql.USER_EFFECTS,
    effects.genre_effects: effects_sql.GENRE_EFFECTS,
    effects.age_effects: effects_sql.AGE_EFFECTS,
    effects.year_effects: effects_sql.YEAR_EFFECTS,
    effects.fit_regularized: effects_sql.FIT_REGULARIZED,
    effects.predict_two_factor: effects_sql.PREDICT_TWO_FACTOR,
    effects.predict_five_factor: effects_sql.PREDICT_FIVE_FACTOR,
    effects.prediction_breakdown: effects_sql.PREDICTION_BREAKDOWN,
    effects.movie_residuals: effects_sql.MOVIE_RESIDUALS,
    effects.top_residuals: effects_sql.TOP_RESIDUALS,
    effects.extreme_movies: effects_sql.EXTREME_MOVIES,
    effects.movie_effects_regularized: effects_sql.MOVIE_EFFECTS_REGULARIZED,
    effects.extreme_movies_regularized: effects_sql.EXTREME_MOVIES_REGULARIZED,
    effects.movie_ranking: effects_sql.MOVIE_RANKING,
    evaluation.baseline_scores: evaluation_sql.BASELINE_SCORES,
    evaluation.strict_rmse: evaluation_sql.STRICT_RMSE,
    evaluation.stagewise_scores: evaluation_sql.STAGEWISE_SCORES,
    evaluation.error_by_support: evaluation_sql.ERROR_BY_SUPPORT,
    evaluation.backtest_by_year: evaluation_sql.YEARLY_BACKTEST,
    evaluation.sweep_two_factor: evaluation_sql.SWEEP_TWO_FACTOR,
    evaluation.sweep_five_factor: evaluation_sql.SWEEP_FIVE_FACTOR,
    evaluation.cross_validate_penalty: evaluation_sql.CROSS_VALIDATE_PENALTY,
    evaluation.train_final_model: evaluation_sql.TRAIN_FINAL_MODEL,
    evaluation.holdout_evaluation: evaluation_sql.HOLDOUT_EVALUATION,
    evaluation.model_leaderboard: evaluation_sql.MODEL_LEADERBOARD,
    serving.batch_score_requests: serving_sql.SCORED_REQUESTS,
    serving.stream_score_requests: serving_sql.SCORED_REQUESTS,
    serving.recommend_movies: serving_sql.RECOMMEND_MOVIES,
    serving.evaluate_recommendations: serving_sql.RECOMMENDATION_SCORES,
    serving.stream_error_monitor: serving_sql.MONTHLY_ERROR,
    upkeep.merge_ratings: upkeep_sql.MERGE_RATINGS,
    upkeep.merge_catalog: upkeep_sql.MERGE_CATALOG,
    upkeep.refresh_movie_effects: upkeep_sql.REFRESH_MOVIE_EFFECTS,
    upkeep.stream_monthly_mean: exploration_sql.MONTHLY_MEAN,
    upkeep.stream_movie_effects: upkeep_sql.SHRUNK_MOVIE_EFFECTS,
    upkeep.stream_latest_ratings: upkeep_sql.LATEST_RATINGS,
    upkeep.stream_rating_bursts: upkeep_sql.RATING_BURSTS,
}

# Together, these queries cover every code path that collects a count, a mean or a list of keys to the driver.
EMPTY_INPUT_CASES = [
    profiling.approx_heavy_keys,
    profiling.distinct_counts,
    profiling.key_profile,
    profiling.pivot_top_movies,
    profiling.table_preview,
    exploration.exploratory_report,
    exploration.numeric_summary,
    splitting.nested_split,
    splitting.split_audit,
    effects.extreme_movies,
    evaluation.baseline_scores,
    evaluation.cross_validate_penalty,
    evaluation.model_leaderboard,
    evaluation.backtest_by_year,
    serving.recommend_movies,
    serving.evaluate_recommendations,
    upkeep.refresh_movie_effects,
    upkeep.stream_movie_effects,
]

CASES = [
    *product(["data_dir", "odd_dir"], SQL_BY_QUERY),
    *product(["empty_dir"], EMPTY_INPUT_CASES),
]

FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module", autouse=True)
def every_plan_is_checked():
    """Fail any action, including a query's intermediate actions, whose physical plan has a forbidden operator."""

    def with_plan_check(action, get_dataframe):
        def wrapper(instance, *args, **kwargs):
            plan = get_dataframe(instance)._jdf.queryExecution().sparkPlan().toString()
            assert not [
                operator for operator in FORBIDDEN_OPERATORS if operator in plan
            ]
            return action(instance, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("collect", "count", "isEmpty", "toArrow"):
            patch.setattr(
                DataFrame,
                name,
                with_plan_check(getattr(DataFrame, name), lambda df: df),
            )
        patch.setattr(
            DataFrameWriter,
            "parquet",
            with_plan_check(DataFrameWriter.parquet, lambda writer: writer._df),
        )
        yield


@pytest.fixture(scope="module")
def runs(request, spark):
    """Submit all selected cases to a thread pool, since a single query on small tables leaves most cores idle."""

    def run_query(query, data_dir, allow_broadcast):
        session = spark.newSession()
        if not allow_broadcast:
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        return query(session, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (folder, query): pool.submit(
            run_query,
            query,
            request.getfixturevalue(folder),
            allow_broadcast=folder != "odd_dir",
        )
        for folder, query in map(itemgetter("folder", "query"), selected_cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder, query", CASES)
def test_query_matches_sql(request, runs, folder, query):
    assert_same_table(
        runs[folder, query].result(),
        run_sql(SQL_BY_QUERY[query], request.getfixturevalue(folder)),
    )


def test_plan_check_covers_intermediate_tables(spark):
    with pytest.raises(AssertionError):
        materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
