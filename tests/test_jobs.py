"""Tests for batch jobs from input files to output tables, including reruns and failure recovery."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import lit
from halfstar.plans import ingest, merge, report
from halfstar.plans.refresh import MovieEffectStore
from halfstar.queries import common_sql, exploration, profiling, upkeep_sql
from halfstar.schema import MOVIE_LINES_SCHEMA, RATING_LINES_SCHEMA
from halfstar.session import create_local_dataframe
from halfstar.sources.output import OutputFolder
from halfstar.sources.text import read_lines
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.odd_tables import EDGE_CASE_MOVIE_LINES, EDGE_CASE_RATING_LINES


def stop(*arguments):
    raise InterruptedError


def test_every_rating_line_is_loaded_or_quarantined_once(
    spark, odd_dir, raw_dir, output
):
    for _ in range(2):
        result = ingest.ingest_ratings(read_lines(spark, f"{raw_dir}/ratings*"), output)
        assert_matches_sql(
            ingest.line_statuses(result),
            f"FROM {common_sql.PARSED_RATING_LINES}",
            odd_dir,
        )

    status_by_line = {row.line: row.status for row in result.quarantine.collect()}
    status_counts = Counter(
        status_by_line.get(line, "ok") for line in EDGE_CASE_RATING_LINES
    )
    assert status_counts == {"ok": 4, "bad_key": 8, "bad_rating": 6, "bad_time": 3}


def test_ingest_movies_keeps_last_line_per_movie_and_preserves_quotes(
    spark, odd_dir, raw_dir, output
):
    result = ingest.ingest_movies(read_lines(spark, f"{raw_dir}/movies.dat"), output)
    assert_matches_sql(result.table, f"FROM {common_sql.INGESTED_MOVIES}", odd_dir)
    movies = {row.movie_id: row[1:] for row in result.table.collect()}
    assert (movies[900], movies[17], movies[19]) == (
        ("Corrected (2002)", "Drama"),
        ("", ""),
        ("A", "B (1995)"),
    )
    assert '"Quoted", With: Marks (2009)' in {title for title, _ in movies.values()}
    assert sorted(row.line for row in result.quarantine.collect()) == sorted(
        EDGE_CASE_MOVIE_LINES[:3]
    )


def test_report_tables_match_standalone_queries(spark, odd_dir, output):
    report.write_report(spark, odd_dir, output.path)
    assert len(output.child("sections").names()) == 8
    query_by_table = {
        "profile/columns": profiling.table_profile,
        "profile/id_ranges": profiling.key_profile,
        "profile/distinct_counts": profiling.distinct_counts,
        "profile/sample_pivot": profiling.sample_pivot,
        "summaries/numeric": exploration.numeric_summary,
        "summaries/dispersion": exploration.rating_dispersion,
        "summaries/popularity": exploration.movie_popularity,
        "summaries/short_genre_stats": exploration.short_genre_stats,
        "summaries/genre_error_bars": exploration.genre_error_bars,
        "histograms/ids": exploration.id_histograms,
        "histograms/activity_log": exploration.activity_log_histograms,
        "trends/age": exploration.age_trend,
        "trends/month": exploration.monthly_trend,
    }
    for name, query in query_by_table.items():
        assert_same_rows(output.read(name), query(spark, odd_dir))


def test_top_movie_matrix_maps_columns_to_movie_ids(ratings_of, output):
    ratings = ratings_of([(1, 8, 2.0), (1, 8, 3.0), (2, 5, 4.0), (2, 6, 1.0)])
    matrix = report.write_top_movie_matrix(ratings, output, k=4)
    assert sorted(matrix.collect()) == [
        (1, 2.5, None, None, None),
        (2, None, 4.0, 1.0, None),
    ]
    assert [field.metadata.get("movie_id") for field in matrix.schema[1:]] == [
        8,
        5,
        6,
        None,
    ]
    movie_id_by_column = {
        row.column_name: row.movie_id for row in output.read("columns").collect()
    }
    assert movie_id_by_column == {"movie_1": 8, "movie_2": 5, "movie_3": 6}


def test_merge_ratings_is_idempotent_on_retry_and_redelivery(odd, output, monkeypatch):
    table = merge.open_ratings_table(output.child("current"), odd.ratings)
    lines = odd.read("rating_lines")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(OutputFolder, "document", stop)
        merge.merge_ratings(table, lines, output.child("first"))
    merged = merge.merge_ratings(table, lines, output.child("first"))
    assert_matches_sql(merged, upkeep_sql.MERGE_RATINGS, odd.folder)
    redelivered = merge.merge_ratings(table, lines, output.child("resent"))
    assert_same_rows(redelivered, merged.withColumn("outcome", lit("kept")))


def test_replayed_catalog_batch_does_not_overwrite_newer_batch(
    spark, movies_of, output
):
    table = merge.open_catalog_table(
        output.child("current"), movies_of([(1, "Old", None), (2, None, None)])
    )
    first, second = (
        create_local_dataframe(spark, [(1, line)], MOVIE_LINES_SCHEMA)
        for line in ("1::Old", "1::New::War")
    )
    merged = merge.merge_catalog(table, first, output.child("first"))
    assert sorted(merged.collect()) == [
        (1, "Old", "", "updated"),
        (2, None, None, "kept"),
    ]
    merge.merge_catalog(table, second, output.child("second"))
    assert min(merge.merge_catalog(table, first, output.child("first")).collect()) == (
        1,
        "New",
        "War",
        "kept",
    )


def test_refresh_skips_duplicate_files_but_applies_new_content_with_same_name(
    spark, odd, output
):
    store = MovieEffectStore(output)
    lines = odd.read("rating_lines")
    store.initialize(odd.ratings)
    store.apply(lines.filter("file_name = 'ratings-1.dat'"))
    store.apply(lines)
    store.apply(lines.repartition(3))
    store.initialize(odd.ratings)
    assert_matches_sql(store.effects(), upkeep_sql.REFRESH_MOVIE_EFFECTS, odd.folder)
    assert all(Path(output.path).name in path for path in store.effects().inputFiles())

    store.apply(
        create_local_dataframe(
            spark, [(1, "ratings-1.dat", "1::777::4::5")], RATING_LINES_SCHEMA
        )
    )
    assert store.effects().filter("movie_id = 777").first().n_new == 1


def test_incremental_refresh_applies_each_distinct_file_with_same_name_once(
    spark, ratings_of, output, tmp_path
):
    store = MovieEffectStore(output)
    input_dir = tmp_path / "inbox"
    store.initialize(ratings_of([]))
    for subdir, line in (
        ("day1", "1::7::4::5"),
        ("day2", "2::8::2::5"),
        ("resent", "1::7::4::5"),
    ):
        (input_dir / subdir).mkdir(parents=True)
        (input_dir / subdir / "ratings.dat").write_text(line)
        store.apply(read_lines(spark, str(input_dir)))
    assert sorted(store.effects().select("movie_id", "n", "effect").collect()) == [
        (7, 1, 0.25),
        (8, 1, -0.25),
    ]
