"""End-to-end study pipeline: from raw files to a data profile, a leaderboard, diagnostics and a final model.

The input folder holds the raw text as files or folders whose names start with ``ratings`` or ``movies``. The jobs may
share an output folder, and each resumes from the tables already completed there.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from halfstar.models import tuning
from halfstar.models.additive import DEFAULT_PENALTY, fit_additive
from halfstar.models.diagnostics import get_best_and_worst_movies, top_residuals
from halfstar.models.effects import MOVIE, USER
from halfstar.operators.features import join_catalog_filtered
from halfstar.operators.pivots import pivot_by_title
from halfstar.operators.profiling import describe_splits
from halfstar.operators.reshape import union_all
from halfstar.operators.sampling import sample_rows
from halfstar.operators.splits import HOLDOUT, TRAIN, VALIDATION
from halfstar.plans.prepare import Splits, prepare_splits
from halfstar.plans.training import train_additive
from halfstar.schema import RATING_COLUMNS
from halfstar.session import run_concurrently, create_local_dataframe
from halfstar.sources.output import OutputFolder
from halfstar.sources.scratch import temporary_tables
from halfstar.sources.text import read_lines


def compare_models(splits: Splits, output: OutputFolder) -> DataFrame:
    """Tune and score every model on ``splits``, write ``score_curves`` and ``leaderboard``, and return the latter."""
    curves = output.table("score_curves", lambda: tuning.study_curves(*splits))
    return output.table("leaderboard", lambda: tuning.leaderboard(curves))


def write_diagnostics(
    splits: Splits, output: OutputFolder, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Write diagnostics showing why movie effects need regularization, and return them as five rankings in one table.

    ``top_residuals`` holds the development ratings with the largest residuals under unregularized effects,
    ``extreme_movies`` the best and worst movies by those effects, and ``extreme_movies_shrunk`` the same rankings after
    a regularized fit on all development ratings.
    """
    development = splits.development.select(*RATING_COLUMNS)
    movies = splits.movies
    with temporary_tables(output.spark):
        unregularized_model, regularized_effects = run_concurrently(
            output.spark,
            lambda: fit_additive(splits.train, [MOVIE]),
            lambda: fit_additive(
                development, [MOVIE], penalty=penalty, centre_on=splits.train
            ).effects[MOVIE],
        )
        counts = regularized_effects.select(MOVIE, "n")
        builders = {
            "top_residuals": lambda: join_catalog_filtered(
                top_residuals(unregularized_model, development, movies), counts
            ),
            "extreme_movies": lambda: join_catalog_filtered(
                get_best_and_worst_movies(
                    unregularized_model.effects[MOVIE], movies
                ).drop("n"),
                counts,
            ),
            "extreme_movies_shrunk": lambda: get_best_and_worst_movies(
                regularized_effects, movies
            ),
        }
        write_tasks = (
            partial(output.table, name, builder) for name, builder in builders.items()
        )
        residuals, unregularized_extremes, regularized_extremes = run_concurrently(
            output.spark, *write_tasks
        )

    def format_ranking(
        table: DataFrame, list_name: Column, user_id: Column, amount_column: str
    ) -> DataFrame:
        labelled = table.withColumns(
            {
                "list_name": list_name,
                USER: user_id.cast("bigint"),
                "amount": col(amount_column),
            }
        )
        return labelled.select(
            "list_name", "rank_no", MOVIE, "title", "n", USER, "amount"
        )

    return union_all(
        [
            format_ranking(residuals, lit("residuals"), col(USER), "residual"),
            format_ranking(unregularized_extremes, col("side"), lit(None), "effect"),
            format_ranking(
                regularized_extremes,
                concat("side", lit("_shrunk")),
                lit(None),
                "effect",
            ),
        ]
    )


def write_description(splits: Splits, output: OutputFolder) -> DataFrame:
    """Write and return the ``description`` of each split; also write their ``profiles`` and a ``sample_pivot``."""
    split_indices = {TRAIN: [0], VALIDATION: [1], HOLDOUT: [2], "development": [0, 1]}
    development = splits.development.select(*RATING_COLUMNS)
    description, _ = run_concurrently(
        output.spark,
        lambda: output.table(
            "description", lambda: describe_splits(splits[:3], split_indices)
        ),
        lambda: output.table(
            "sample_pivot",
            lambda: pivot_by_title(sample_rows(development), splits.movies),
        ),
    )
    profiles = [
        (split.split_name, position, name, data_type, split.n_rows)
        for split in description.collect()
        for position, (name, data_type) in enumerate(splits.train.dtypes, start=1)
    ]
    schema = "split_name string, column_no int, column_name string, data_type string, n_rows bigint"
    output.table("profiles", create_local_dataframe(output.spark, profiles, schema))
    return description


def run_study(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Load, split, describe, diagnose, tune and score; save the final model, and return the leaderboard."""
    splits, output = _load_and_split(spark, input_folder, output_folder)
    jobs = (
        partial(job, splits, output)
        for job in (compare_models, write_description, write_diagnostics)
    )
    leaderboard, _, _ = run_concurrently(spark, *jobs)
    penalty = leaderboard.filter(col("model_name") == "final_holdout").first().lam
    train_additive(
        splits.development, splits.movies, output, penalty, centre_on=splits.train
    )
    return leaderboard


def run_diagnostics(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Load and split the raw files, then run :func:`write_diagnostics`."""
    return write_diagnostics(*_load_and_split(spark, input_folder, output_folder))


def run_description(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Load and split the raw files, then run :func:`write_description`."""
    return write_description(*_load_and_split(spark, input_folder, output_folder))


def _load_and_split(
    spark: SparkSession, input_folder: str, output_folder: str
) -> tuple[Splits, OutputFolder]:
    input_paths = [f"{input_folder}/ratings*", f"{input_folder}/movies*"]
    output = OutputFolder.for_run(spark, output_folder, "study", *input_paths)
    return (
        prepare_splits(*(read_lines(spark, path) for path in input_paths), output),
        output,
    )
