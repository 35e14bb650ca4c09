"""Queries for evaluating the additive models and tuning their regularization penalty."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from halfstar.models import backtest, evaluation, tuning
from halfstar.models.additive import DEFAULT_PENALTY, fit_additive
from halfstar.models.effects import FIVE_FACTORS
from halfstar.operators.splits import HOLDOUT, VALIDATION
from halfstar.plans import study, training
from halfstar.plans.prepare import Splits
from halfstar.sources.output import OutputFolder
from halfstar.sources.tables import Tables


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation RMSE for two baselines: the training mean and a constant prediction."""
    tables = Tables(spark, data_dir)
    return evaluation.baseline_scores(tables.ratings, tables.validation)


def strict_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unregularized five-factor model's validation and holdout RMSE, reporting missing predictions."""
    tables = Tables(spark, data_dir)
    model = fit_additive(tables.ratings, FIVE_FACTORS, tables.movies)
    return evaluation.strict_scores(
        model, {VALIDATION: tables.validation, HOLDOUT: tables.holdout}, tables.movies
    )


def stagewise_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation RMSE as each factor is added."""
    tables = Tables(spark, data_dir)
    model = fit_additive(tables.ratings, FIVE_FACTORS, tables.movies, DEFAULT_PENALTY)
    return evaluation.stagewise_scores(
        model, tables.ratings, tables.validation, tables.movies
    )


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation RMSE with and without regularization, bucketed by training ratings per movie."""
    tables = Tables(spark, data_dir)
    return evaluation.error_by_support(
        tables.ratings, tables.validation, {"plain": 0.0, "shrunk": DEFAULT_PENALTY}
    )


def backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the five-factor model on each year's ratings, retraining on all earlier years."""
    tables = Tables(spark, data_dir)
    return backtest.backtest_by_year(tables.ratings, tables.movies)


def sweep_two_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie and user model's validation RMSE for 101 penalties."""
    tables = Tables(spark, data_dir)
    return tuning.score_curve(tables.ratings, tables.validation)


def sweep_five_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-factor model's validation RMSE for 101 penalties."""
    tables = Tables(spark, data_dir)
    return tuning.score_curve(tables.ratings, tables.validation, tables.movies)


def search_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five-factor model's best penalty using a sixth as many fits as the full sweep."""
    tables = Tables(spark, data_dir)
    return tuning.search_penalty(tables.ratings, tables.validation, tables.movies)


def cross_validate_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie and user model's five-fold cross-validation RMSE for 101 penalties."""
    return tuning.cross_validate(Tables(spark, data_dir).ratings)


def train_final_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, refit on all development ratings and save the model; return its effects with ``mu`` and ``lam``."""
    tables = Tables(spark, data_dir)
    output = OutputFolder.scratch(spark, "final-model")
    model = training.train_final_model(
        tables.ratings, tables.validation, tables.movies, output
    )
    return model.effect_table().withColumn("lam", lit(model.penalty))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare final holdout RMSE with the target for both the validation-tuned and holdout-tuned penalties."""
    return tuning.holdout_evaluation(
        tuning.study_curves(*Splits.stored(Tables(spark, data_dir)))
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, tune and score every model in the study on the stored splits."""
    return study.compare_models(
        Splits.stored(Tables(spark, data_dir)),
        OutputFolder.scratch(spark, "leaderboard"),
    )
