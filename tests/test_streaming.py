"""Tests that streams match batch results regardless of batching and recover from a failure between write and commit."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from halfstar.models.additive import fit_additive
from halfstar.models.effects import FIVE_FACTORS, TWO_FACTORS
from halfstar.queries import common_sql, exploration_sql, serving_sql, upkeep_sql
from halfstar.sources.output import OutputFolder
from halfstar.sources.tables import Tables
from halfstar.sources.text import stream_lines
from halfstar.streaming import ratings, serving
from halfstar.streaming.sinks import STATE_STORE_SETTINGS
from tests.comparison import assert_matches_sql

N_FILES = 5


@pytest.fixture
def stop_after_write(monkeypatch):
    """Return a runner that fails a job after its next micro-batch is written but before Spark commits it."""

    def run(start_job):
        original_finish = OutputFolder._finish

        def finish_then_fail(*args):
            original_finish(*args)
            raise RuntimeError("stopped for the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(OutputFolder, "_finish", finish_then_fail)
            start_job().wait()

    return run


@pytest.fixture
def feed(spark, odd, tmp_path, stop_after_write):
    """Return a runner that streams a table into a job file by file, injects a failure on the third, then resumes."""

    def run(table_name, start_job):
        arrow_table = pq.read_table(odd.path_of(table_name))
        source = Tables(spark, str(tmp_path))
        Path(source.path_of(table_name)).mkdir()

        def write_files_and_start(file_indices):
            for index in file_indices:
                pq.write_table(
                    arrow_table[index::N_FILES],
                    f"{source.path_of(table_name)}/{index}.parquet",
                )
            return start_job(source.stream(table_name, files_per_batch=1))

        assert write_files_and_start([0, 1]).wait().count() > 0
        stop_after_write(lambda: write_files_and_start([2]))
        return write_files_and_start(range(3, N_FILES)).wait()

    return run


@pytest.mark.parametrize(
    "track, sql",
    [
        (ratings.track_monthly_mean, exploration_sql.MONTHLY_MEAN),
        (ratings.track_latest_ratings, upkeep_sql.LATEST_RATINGS),
        (ratings.track_movie_effects, upkeep_sql.SHRUNK_MOVIE_EFFECTS),
        (ratings.track_bursts, upkeep_sql.RATING_BURSTS),
    ],
    ids=["monthly_mean", "latest_ratings", "movie_effects", "bursts"],
)
def test_streaming_tables_match_batch_sql(feed, odd_dir, output, track, sql):
    assert_matches_sql(
        feed("ratings", lambda stream: track(stream, output)), sql, odd_dir
    )


def test_each_request_is_scored_exactly_once(feed, odd, output):
    model = fit_additive(odd.ratings, FIVE_FACTORS, odd.movies, penalty=3)
    predictions = feed(
        "score_requests",
        lambda stream: serving.serve_requests(model, stream, odd.movies, output),
    )
    assert_matches_sql(predictions, serving_sql.SCORED_REQUESTS, odd.folder)


def test_error_monitor_counts_each_rating_exactly_once(feed, odd, output):
    model = fit_additive(odd.ratings, TWO_FACTORS, penalty=3)
    monthly_errors = feed(
        "holdout_ratings", lambda stream: serving.monitor_error(model, stream, output)
    )
    assert_matches_sql(monthly_errors, serving_sql.MONTHLY_ERROR, odd.folder)


def test_ingest_is_idempotent_on_retry_and_redelivery(
    spark, odd_dir, raw_dir, tmp_path, output, stop_after_write
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def start_job():
        return ratings.ingest_ratings(
            stream_lines(spark, str(input_dir), files_per_batch=1), output
        )

    assert start_job().wait().count() == 0
    for raw_file in Path(raw_dir).glob("ratings*"):
        shutil.copy(raw_file, input_dir)
    stop_after_write(start_job)
    start_job().wait()
    quarantine = spark.read.parquet(output.path_of("ratings_quarantine")).drop(
        "file_name", "line", "batch"
    )
    assert_matches_sql(
        quarantine,
        f"FROM {common_sql.PARSED_RATING_LINES} WHERE status <> 'ok'",
        odd_dir,
    )

    shutil.copy(input_dir / "ratings-0.dat", input_dir / "resent.dat")
    assert_matches_sql(
        start_job().wait(),
        f"SELECT DISTINCT * FROM {common_sql.INGESTED_RATINGS}",
        odd_dir,
    )


def test_ingest_reads_lines_once_and_deduplicates_only_valid_rows(
    spark, tmp_path, output
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name in ("a.dat", "b.dat", "c.dat"):
        (input_dir / name).write_text("1::2::3::4\nbroken\n" * 50)
    job = ratings.ingest_ratings(
        stream_lines(spark, str(input_dir), files_per_batch=2), output
    )
    assert job.wait().collect() == [(1, 2, 3.0, 4)]
    assert [progress.numInputRows for progress in job.query.recentProgress] == [
        200,
        100,
    ]
    assert (
        spark.read.parquet(output.path_of("ratings_quarantine"))
        .filter("line = 'broken'")
        .count()
        == 150
    )


def test_running_job_is_readable_and_leaves_session_config_unchanged(
    spark, odd, output
):
    job = ratings.track_monthly_mean(
        odd.stream("ratings"), output, interval="100 milliseconds"
    )
    try:
        job.query.processAllAvailable()
        assert job.query.isActive
        assert job.query.recentProgress[0].stateOperators[0].numShufflePartitions == 8
        assert_matches_sql(job.read(), exploration_sql.MONTHLY_MEAN, odd.folder)
    finally:
        job.stop()
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
