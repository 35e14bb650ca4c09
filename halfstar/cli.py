"""Run a movie ratings job and show the first rows of its result.

DATA is a folder of the rating site's Parquet tables, FILES is a raw text file or a folder of them, MODEL is the folder
of a saved additive model, and OUTPUT is the job's output folder. Rerunning a job with the same folders resumes it.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from halfstar.models.additive import DEFAULT_PENALTY, AdditiveModel
from halfstar.models.evaluation import overall_score
from halfstar.models.joint import loss_converged
from halfstar.plans import ingest, merge, prepare, report, scoring, study, training
from halfstar.plans.refresh import MovieEffectStore
from halfstar.queries import (
    effects,
    evaluation,
    exploration,
    learning,
    profiling,
    serving,
    splitting,
    upkeep,
)
from halfstar.session import build_session
from halfstar.sources.output import OutputFolder
from halfstar.sources.tables import FILES_PER_BATCH, Tables
from halfstar.sources.text import read_lines, stream_lines
from halfstar.streaming import ratings as rating_streams
from halfstar.streaming import serving as model_streams

QUERIES = {
    name: func
    for module in (
        profiling,
        exploration,
        splitting,
        effects,
        evaluation,
        learning,
        serving,
        upkeep,
    )
    for name, func in inspect.getmembers(module, inspect.isfunction)
    if func.__module__ == module.__name__ and not name.startswith("_")
}

TRAINERS = {
    "additive": lambda tables, output: training.train_additive(
        tables.ratings, tables.movies, output
    ),
    "tuned": lambda tables, output: training.train_final_model(
        tables.ratings, tables.validation, tables.movies, output
    ),
    "joint": lambda tables, output: training.train_jointly(
        tables.ratings, loss_converged(), output, tables.movies
    ),
    "tree": lambda tables, output: training.train_tree(
        tables.ratings, tables.movies, output
    ),
    "forest": lambda tables, output: training.train_forest(
        tables.ratings, tables.movies, output
    ),
    "latent": lambda tables, output: training.train_latent(tables.ratings, output),
}

TRACKERS = {
    "monthly-mean": rating_streams.track_monthly_mean,
    "latest-ratings": rating_streams.track_latest_ratings,
    "movie-effects": rating_streams.track_movie_effects,
    "bursts": rating_streams.track_bursts,
}

_ARGUMENT_CHOICES = {"name": QUERIES, "kind": TRAINERS, "subject": TRACKERS}
_COMMANDS: dict[str, Callable[..., DataFrame]] = {}


def _register_command(name: str) -> Callable:
    """Register a function as a subcommand. Its parameters after ``spark`` become CLI arguments and options."""
    return lambda func: _COMMANDS.setdefault(name, func)


@_register_command("study")
def _study(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Build splits, a leaderboard and a final model from a folder of raw ratings* and movies* files."""
    return study.run_study(spark, files, output)


@_register_command("diagnose")
def _diagnose(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Report the largest residuals and the best and worst titles before and after shrinkage, from raw files."""
    return study.run_diagnostics(spark, files, output)


@_register_command("describe")
def _describe(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Report each split's size, id ranges, density and columns, plus a sample pivot, from raw files."""
    return study.run_description(spark, files, output)


@_register_command("report")
def _report(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Write the statistics, histograms and trend lines of the exploratory report."""
    return report.write_report(spark, data, output)


@_register_command("ingest-ratings")
def _ingest_ratings(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Load raw rating files into a typed table and quarantine rejected lines."""
    output_folder = OutputFolder.for_run(spark, output, "ingest-ratings", files)
    ingest_result = ingest.ingest_ratings(read_lines(spark, files), output_folder)
    return ingest.line_statuses(ingest_result).groupBy("status").count()


@_register_command("ingest-movies")
def _ingest_movies(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Load raw catalog files into a typed table and quarantine rejected lines."""
    output_folder = OutputFolder.for_run(spark, output, "ingest-movies", files)
    return ingest.ingest_movies(read_lines(spark, files), output_folder).table


@_register_command("prepare")
def _prepare(
    spark: SparkSession, rating_files: str, movie_files: str, output: str
) -> DataFrame:
    """Build validated train, validation and holdout tables, including features, from raw files."""
    output_folder = OutputFolder.for_run(
        spark, output, "prepare", rating_files, movie_files
    )
    return prepare.prepare_splits(
        read_lines(spark, rating_files), read_lines(spark, movie_files), output_folder
    ).train


@_register_command("split")
def _split(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Label the stored ratings as train, validation or holdout."""
    tables = Tables(spark, data)
    output_folder = OutputFolder.for_run(
        spark, output, "split", tables.path_of("ratings")
    )
    return (
        prepare.write_splits(tables.ratings, output_folder)
        .groupBy("split_name")
        .count()
    )


@_register_command("compare")
def _compare(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Tune and evaluate the additive models on the stored splits."""
    tables = Tables(spark, data)
    output_folder = OutputFolder.for_run(spark, output, "compare", tables.path_of("*"))
    return study.compare_models(prepare.Splits.stored(tables), output_folder)


@_register_command("train")
def _train(spark: SparkSession, kind: str, data: str, output: str) -> DataFrame:
    """Train a model, save it to OUTPUT/model and evaluate it on the holdout ratings."""
    tables = Tables(spark, data)
    model = TRAINERS[kind](
        tables,
        OutputFolder.for_run(spark, output, f"train {kind}", tables.path_of("*")),
    )
    return overall_score(model.predict(tables.holdout, tables.movies))


@_register_command("score")
def _score(spark: SparkSession, model: str, data: str, output: str) -> DataFrame:
    """Score the stored requests with a saved model."""
    tables = Tables(spark, data)
    folder = OutputFolder.for_run(
        spark,
        output,
        "score",
        model,
        *map(tables.path_of, ("score_requests", "movies")),
    )
    return scoring.score_requests(
        _load_model(spark, model), tables.read("score_requests"), tables.movies, folder
    )


@_register_command("recommend")
def _recommend(
    spark: SparkSession, model: str, data: str, output: str, k: int = 10
) -> DataFrame:
    """Recommend the top k unrated movies for each user with a saved model."""
    tables = Tables(spark, data)
    folder = OutputFolder.for_run(
        spark,
        output,
        f"recommend {k}",
        model,
        *map(tables.path_of, ("ratings", "movies")),
    )
    return scoring.write_recommendations(
        _load_model(spark, model), tables.ratings, tables.movies, folder, k
    )


@_register_command("merge-ratings")
def _merge_ratings(
    spark: SparkSession, data: str, table: str, files: str, output: str
) -> DataFrame:
    """Upsert raw rating files into TABLE, which is initialized from the stored ratings."""
    target_table = merge.open_ratings_table(
        OutputFolder(spark, table), Tables(spark, data).ratings
    )
    output_folder = OutputFolder.for_run(spark, output, f"merge into {table}", files)
    return (
        merge.merge_ratings(target_table, read_lines(spark, files), output_folder)
        .groupBy("outcome")
        .count()
    )


@_register_command("merge-movies")
def _merge_movies(
    spark: SparkSession, data: str, table: str, files: str, output: str
) -> DataFrame:
    """Upsert raw catalog files into TABLE, which is initialized from the stored catalog."""
    target_table = merge.open_catalog_table(
        OutputFolder(spark, table), Tables(spark, data).movies
    )
    output_folder = OutputFolder.for_run(spark, output, f"merge into {table}", files)
    return (
        merge.merge_catalog(target_table, read_lines(spark, files), output_folder)
        .groupBy("outcome")
        .count()
    )


@_register_command("refresh-effects")
def _refresh_effects(
    spark: SparkSession,
    data: str,
    store: str,
    files: str,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Update the movie effects in STORE with raw rating files. STORE is initialized from the stored ratings."""
    effect_store = MovieEffectStore(OutputFolder(spark, store))
    effect_store.initialize(Tables(spark, data).ratings)
    effect_store.apply(read_lines(spark, files))
    return effect_store.effects(penalty)


@_register_command("stream-ingest")
def _stream_ingest(
    spark: SparkSession,
    files: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest rating files as they arrive, loading each rating exactly once."""
    lines = stream_lines(spark, files, files_per_batch)
    return rating_streams.ingest_ratings(
        lines, OutputFolder(spark, output), interval
    ).wait()


@_register_command("stream-track")
def _stream_track(
    spark: SparkSession,
    subject: str,
    data: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update a derived table as files are added to the stored ratings."""
    ratings = Tables(spark, data).stream("ratings", files_per_batch)
    return TRACKERS[subject](ratings, OutputFolder(spark, output), interval).wait()


@_register_command("stream-score")
def _stream_score(
    spark: SparkSession,
    model: str,
    data: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score each incoming request exactly once with a saved model."""
    tables = Tables(spark, data)
    folder = OutputFolder(spark, output)
    requests = tables.stream("score_requests", files_per_batch)
    return model_streams.serve_requests(
        _load_model(spark, model), requests, tables.movies, folder, interval
    ).wait()


@_register_command("stream-monitor")
def _stream_monitor(
    spark: SparkSession,
    model: str,
    data: str,
    output: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Monitor a saved model's monthly error as files are added to the holdout ratings."""
    tables = Tables(spark, data)
    folder = OutputFolder(spark, output)
    ratings = tables.stream("holdout_ratings", files_per_batch)
    return model_streams.monitor_error(
        _load_model(spark, model), ratings, folder, interval, tables.movies
    ).wait()


@_register_command("query")
def _query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a predefined query and optionally write its result as Parquet to a new folder."""
    result_df = QUERIES[name](spark, data)
    if output is None:
        return result_df
    result_df.write.parquet(output)
    return spark.read.parquet(output)


def _load_model(spark: SparkSession, model: str) -> AdditiveModel:
    return AdditiveModel.load(OutputFolder(spark, model))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="halfstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, func in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for parameter in list(inspect.signature(func).parameters.values())[1:]:
            if parameter.name in _ARGUMENT_CHOICES:
                subparser.add_argument(
                    parameter.name, choices=sorted(_ARGUMENT_CHOICES[parameter.name])
                )
            elif parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, metavar=parameter.name.upper())
            else:
                option_type = (
                    str if parameter.default is None else type(parameter.default)
                )
                option = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    option, type=option_type, default=parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv``, which defaults to the command-line arguments, and run the selected command."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    options.pop("run")(build_session(), **options).show(truncate=60)
