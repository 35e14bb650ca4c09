"""Tests for summaries and histograms on known values, and for trend lines against dense NumPy references."""

import numpy as np
import pytest

from halfstar.operators import histograms, summaries
from halfstar.operators.spline import spline_trend
from halfstar.queries import exploration, exploration_sql
from halfstar.session import create_local_dataframe
from tests.comparison import run_sql


def create_points_df(spark, x, y):
    return create_local_dataframe(spark, zip(x, y), "x double, y double")


def collect_trend_arrays(trend_df):
    rows = sorted(trend_df.collect())
    assert [row.point_no for row in rows] == list(range(1, len(rows) + 1))
    return np.array(rows)[:, 1:].T


def query_reference_points(x_expr, groups_sql, data_dir):
    table = run_sql(
        f"SELECT CAST({x_expr} AS DOUBLE), mean_rating FROM ({groups_sql}) WHERE {x_expr} IS NOT NULL",
        data_dir,
    )
    return [column.to_numpy() for column in table.columns]


def dense_local_regression(x, y, grid):
    def compute_smoother_weights(target):
        distance = np.abs(x - target)
        bandwidth = np.sort(distance)[int(0.75 * len(x)) - 1]
        weight = np.maximum(0, 1 - (distance / bandwidth) ** 3) ** 3
        centre = np.average(x, weights=weight)
        design = np.vander(x - centre, 3)
        return (
            np.vander([target - centre], 3)
            @ np.linalg.solve(design.T * weight @ design, design.T * weight)
        )[0]

    residual_maker = np.eye(len(x)) - np.array(
        [compute_smoother_weights(point) for point in x]
    )
    variance = np.sum((residual_maker @ y) ** 2) / np.trace(
        residual_maker.T @ residual_maker
    )
    weights = np.array([compute_smoother_weights(point) for point in grid])
    return weights @ y, np.sqrt(np.sum(weights**2, axis=1) * variance)


def dense_spline(x, y, grid):
    """Fit a reference spline in the truncated power basis, integrating the roughness penalty numerically."""
    x_min, x_range = x.min(), np.ptp(x)
    knots = np.quantile(np.unique((x - x_min) / x_range), np.linspace(0, 1, 10))

    def evaluate_nonlinear_basis(t, power):
        truncated_powers = np.maximum(t[:, None] - knots, 0) ** power
        differences = (truncated_powers[:, :-1] - truncated_powers[:, -1:]) / (
            knots[-1] - knots[:-1]
        )
        return differences[:, :-1] - differences[:, -1:]

    def build_design_matrix(values):
        t = (values - x_min) / x_range
        return np.column_stack([np.ones_like(t), t, evaluate_nonlinear_basis(t, 3)])

    midpoints = (np.arange(200_000) + 0.5) / 200_000
    roughness_root = np.pad(
        np.linalg.qr(
            6 * evaluate_nonlinear_basis(midpoints, 1) / np.sqrt(len(midpoints)),
            mode="r",
        ),
        ((0, 0), (2, 0)),
    )

    def fit(penalty):
        augmented = np.vstack(
            [build_design_matrix(x), np.sqrt(penalty) * roughness_root]
        )
        target = np.pad(y, (0, 8))
        q, r = np.linalg.qr(augmented)
        coefficients = np.linalg.solve(r, q.T @ target)
        penalized_rss = np.sum((target - augmented @ coefficients) ** 2)
        criterion = (
            (len(x) - 2) * np.log(penalized_rss)
            + 2 * np.log(np.abs(np.diag(r))).sum()
            - 8 * np.log(penalty)
        )
        se = np.linalg.norm(
            np.linalg.solve(r.T, build_design_matrix(grid).T), axis=0
        ) * np.sqrt(penalized_rss / (len(x) - 2))
        return criterion, build_design_matrix(grid) @ coefficients, se

    return min(map(fit, np.geomspace(1e-10, 1e7, 2000)), key=lambda result: result[0])[
        1:
    ]


def test_quartiles_are_interpolated(ratings_of, movies_of):
    moments = summaries.as_moments(
        ratings_of([(1, 1, rating) for rating in (1.0, 2.0, 3.0, 5.0)])
    )
    stats = {
        row[0]: row[1:]
        for row in summaries.numeric_summary(moments, movies_of([])).collect()
    }
    assert stats["rating"] == (4, 0, 1.0, 1.75, 2.5, 2.75, 3.5, 5.0)
    assert stats["release_year"] == (0, 4, *[None] * 6)


def test_min_ratings_flags_groups_without_filtering(stored):
    bars = summaries.genre_error_bars(
        summaries.as_moments(stored.ratings), stored.movies, min_ratings=100
    ).collect()
    assert {(row.charted, row.n >= 100) for row in bars} == {
        (True, True),
        (False, False),
    }


@pytest.mark.parametrize(
    "ids, bins",
    [
        ([6, 15, 16], [(1, 5, 15, 2), (2, 15, 25, 1)]),
        ([5, 15], [(1, 5, 15, 2)]),
        ([-16, -15, -5], [(-2, -25, -15, 2), (-1, -15, -5, 1)]),
    ],
)
def test_bins_are_right_closed_and_first_bin_includes_minimum(spark, ids, bins):
    counts = create_local_dataframe(
        spark, [(value, 1) for value in ids], "id bigint, n bigint"
    )
    assert sorted(histograms.histogram_by_width(counts, "id", 10).collect()) == bins


@pytest.mark.parametrize(
    "values, counts",
    [([3.0, 3.0], {30: 2}), ([0.5, 1.5, 4.5], {1: 2, 2: 0, 3: 0, 4: 1})],
)
def test_histogram_by_count_includes_empty_bins(spark, values, counts):
    df = create_local_dataframe(
        spark, [(5, value, 1) for value in values], "bins int, value double, n bigint"
    )
    assert {
        row.bin_no: row.n for row in histograms.histogram_by_count(df).collect()
    } == counts


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
@pytest.mark.parametrize(
    "query, x, groups",
    [
        (exploration.age_trend, "age", exploration_sql.MEAN_BY_AGE),
        (exploration.monthly_trend, "epoch(month_start)", exploration_sql.MONTHLY_MEAN),
    ],
    ids=["age", "month"],
)
def test_local_regression_trends_match_dense_reference(
    spark, request, folder, query, x, groups
):
    data_dir = request.getfixturevalue(folder)
    points = query_reference_points(x, groups, data_dir)
    grid, *curve = collect_trend_arrays(query(spark, data_dir))
    np.testing.assert_allclose(grid, np.linspace(points[0].min(), points[0].max(), 80))
    np.testing.assert_allclose(curve, dense_local_regression(*points, grid), rtol=1e-6)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_popularity_trend_matches_dense_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    grid, fit, se = collect_trend_arrays(exploration.popularity_trend(spark, data_dir))
    expected_fit, expected_se = dense_spline(
        *query_reference_points("rate", exploration_sql.MOVIE_POPULARITY, data_dir),
        grid,
    )
    np.testing.assert_allclose(fit, expected_fit, atol=2e-3)
    np.testing.assert_allclose(se, expected_se, rtol=0.01)


def test_spline_fits_nonlinear_and_linear_data(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.exponential(2, 3000), 2)
    y = np.sin(x) + rng.normal(0, 0.3, len(x))
    grid, fit, se = collect_trend_arrays(
        spline_trend(create_points_df(spark, x, y), 80)
    )
    expected_fit, expected_se = dense_spline(x, y, grid)
    np.testing.assert_allclose(fit, expected_fit, atol=2e-3)
    np.testing.assert_allclose(se, expected_se, rtol=0.01)

    grid, fit, se = collect_trend_arrays(
        spline_trend(create_points_df(spark, x, 1 + x / 4), 80)
    )
    np.testing.assert_allclose(fit, 1 + grid / 4, atol=1e-6)
    assert se.max() < 1e-5
