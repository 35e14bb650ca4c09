"""Tests for column expressions against known expected values."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col

from halfstar.functions import catalog, moments, parsing, ratings, times
from halfstar.session import create_local_dataframe


@pytest.fixture
def evaluate(spark):
    """Provide a helper that evaluates an expression on a single column and returns results keyed by input value."""

    def evaluate_expression(expression, schema, values):
        rows = (
            create_local_dataframe(spark, [(value,) for value in values], schema)
            .select("*", expression)
            .collect()
        )
        return dict(map(tuple, rows))

    return evaluate_expression


def to_epoch_seconds(iso_timestamp):
    return int(
        datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc).timestamp()
    )


def test_release_year_is_extracted_by_position(evaluate):
    expected = {
        "Quiet Harbor (1995)": 1995,
        "Saga (1988-1991)": 1991,
        "1995)": 1995,
        "🎬 (0042)": 42,
    }
    expected |= dict.fromkeys(
        [
            "No Year Here",
            "Up",
            "",
            None,
            "1995",
            "Late (1995) ",
            "A (-123)",
            "A (１９９５)",
        ]
    )
    assert evaluate(catalog.release_year(), "title string", expected) == expected


def test_clean_title_drops_last_seven_code_points(evaluate):
    expected = {
        "Quiet Harbor (1995)": "Quiet Harbor",
        "No Year Here": "No Ye",
        "Up": "",
        "🎬" * 9: "🎬🎬",
        None: None,
    }
    assert evaluate(catalog.clean_title(), "title string", expected) == expected


def test_is_short_genre_checks_string_length(evaluate):
    expected = {
        "Drama": True,
        "Documentary": False,
        "War|IMAX": True,
        "": True,
        "Фэнтези": True,
        None: None,
    }
    assert evaluate(catalog.is_short_genre(), "genres string", expected) == expected


def test_genre_names_are_distinct_and_untrimmed(evaluate):
    expected = {
        "War|Epic|War": ["War", "Epic"],
        "|Crime | Noir|": ["Crime ", " Noir"],
        "": [],
        None: None,
    }
    assert evaluate(catalog.genre_names(), "genres string", expected) == expected


def test_nearest_month_rounds_midpoint_up(evaluate):
    expected = {
        to_epoch_seconds("2001-01-16 11:59:59"): date(2001, 1, 1),
        to_epoch_seconds("2001-01-16 12:00:00"): date(2001, 2, 1),
        to_epoch_seconds("2001-02-15 00:00:00"): date(2001, 3, 1),
        to_epoch_seconds("2000-02-15 00:00:00"): date(2000, 2, 1),
        to_epoch_seconds("1999-12-31 23:59:59"): date(2000, 1, 1),
        ratings.MAX_TS: date(2038, 2, 1),
    }
    assert evaluate(times.nearest_month("ts"), "ts bigint", expected) == expected


def test_year_is_in_utc(evaluate):
    expected = {
        to_epoch_seconds("2004-12-31 23:59:59"): 2004,
        to_epoch_seconds("2005-01-01 00:00:00"): 2005,
        -1: 1969,
        2**63 - 1: None,
    }
    assert evaluate(times.utc_year("ts"), "ts bigint", expected) == expected


def test_integers_parse_strictly(evaluate):
    expected = {
        "7": 7,
        " +007 ": 7,
        "-9223372036854775808": -(2**63),
        "0" * 40 + "1": 1,
    }
    expected |= dict.fromkeys(
        ["9223372036854775808", "3.7", "3.", "7\t", "7\n", "1 2", "", "-", "７", "7L"]
    )
    assert (
        evaluate(parsing.parse_integer(col("text")), "text string", expected)
        == expected
    )


def test_decimals_parse_strictly(evaluate):
    expected = {"4": 4.0, " +3.50 ": 3.5, ".5": 0.5, "4.": 4.0, "-1": -1.0}
    expected |= dict.fromkeys(
        ["NaN", "Infinity", "4e0", "4d", "3,5", "1.2.3", ".", "", "0x4"]
    )
    assert (
        evaluate(parsing.parse_decimal(col("text")), "text string", expected)
        == expected
    )


def test_is_valid_requires_half_step_rating_and_timestamp_in_range(ratings_of):
    valid_rows = [(1, 1, 0.5, 1), (1, 1, 5.0, ratings.MAX_TS)]
    invalid_rows = [(1, 1, rating, 5) for rating in (None, float("nan"), 0.0, 3.7, 5.5)]
    invalid_rows += [(1, 1, 3.0, ts) for ts in (None, 0, ratings.MAX_TS + 1)]
    assert (
        ratings_of(valid_rows + invalid_rows).filter(ratings.is_valid()).collect()
        == valid_rows
    )


def test_recency_key_sorts_by_timestamp_then_rating_and_round_trips(ratings_of):
    sorted_rows = [
        (1, 1, 5.0, 1),
        (1, 1, 0.5, 2),
        (1, 1, 4.5, ratings.MAX_TS),
        (1, 1, 5.0, ratings.MAX_TS),
    ]
    packed_df = (
        ratings_of(sorted_rows[::-1])
        .select(ratings.pack_recency_key().alias("packed"))
        .orderBy("packed")
    )
    assert packed_df.select(*ratings.unpack_recency_key("packed")).collect() == [
        row[2:] for row in sorted_rows
    ]


def test_variance_and_standard_error_are_null_for_one_rating_and_zero_for_equal_ratings(
    spark,
):
    large_count = 10**11 + 1
    rows = [
        (1, 3.0, 9.0),
        (large_count, 3.5 * large_count, 12.25 * large_count),
        (2, 6.0, 20.0),
    ]
    moments_df = create_local_dataframe(
        spark, rows, "n bigint, total double, squares double"
    )
    assert moments_df.select(
        moments.variance(), moments.standard_error()
    ).collect() == [(None, None), (0, 0), (2, 1)]
