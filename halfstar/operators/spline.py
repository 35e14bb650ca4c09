"""Trend fitting with a penalized natural cubic spline, with smoothness selected by REML (Wood, JRSS-B 2011).

The points are never collected to the driver. Spark computes the knots as exact quantiles and aggregates about a dozen
power sums per knot interval. Those sums determine the normal equations, which have one row per knot and are solved in
NumPy.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from halfstar.operators.ranking import with_global_row_number
from halfstar.schema import TREND_SCHEMA
from halfstar.session import create_local_dataframe

KNOTS = 10

# The penalty grid search extends by this factor beyond the range of penalties that affect the fit.
_PENALTY_MARGIN = 1e10
_PENALTY_STEPS = 20_000


def spline_trend(
    points: DataFrame, grid_size: int, num_knots: int = KNOTS
) -> DataFrame:
    """Fit a spline to any number of points ``x``, ``y``, with knots at evenly spaced quantiles of the distinct ``x``.

    Returns the ``fit`` and its posterior standard error ``se`` at ``grid_size`` evenly spaced ``x`` values. The result
    is empty unless there are more distinct ``x`` values than knots.
    """
    sums_by_x = points.groupBy("x").agg(
        count("*").alias("n"),
        F.sum("y").alias("total"),
        F.sum(col("y") * col("y")).alias("squares"),
    )
    ranked_sums = with_global_row_number(sums_by_x, ["x"], "place")
    num_distinct_x = ranked_sums.count()
    if num_distinct_x <= num_knots:
        return create_local_dataframe(points.sparkSession, [], TREND_SCHEMA)

    basis = _Basis.through(
        _interpolate_quantiles(ranked_sums, num_distinct_x, num_knots)
    )
    knot_values, covariance_root = _solve_penalized(
        _build_normal_equations(ranked_sums, basis), basis.roughness_root
    )

    grid = np.linspace(basis.knots[0], basis.knots[-1], grid_size)
    design = basis.at(grid)
    std_errors = np.linalg.norm(design @ covariance_root, axis=1)
    return create_local_dataframe(
        points.sparkSession,
        zip(range(1, grid_size + 1), grid, design @ knot_values, std_errors),
        TREND_SCHEMA,
    )


def _interpolate_quantiles(
    ranked_sums: DataFrame, num_distinct_x: int, num_quantiles: int
) -> np.ndarray:
    """Compute evenly spaced quantiles of the distinct ``x`` by linear interpolation between adjacent values."""
    ranks = np.linspace(1, num_distinct_x, num_quantiles)
    neighbor_ranks = np.union1d(np.floor(ranks), np.ceil(ranks)).astype(int).tolist()
    neighbors = np.array(
        sorted(
            ranked_sums.filter(col("place").isin(neighbor_ranks))
            .select("place", "x")
            .collect()
        )
    )
    return np.interp(ranks, neighbors[:, 0], neighbors[:, 1])


@dataclass(frozen=True)
class _Basis:
    """A natural cubic spline basis, parameterized by the spline's values at the knots.

    ``pieces[j]`` maps those values to the four polynomial coefficients on interval ``j``, with the interval normalized
    to [0, 1]. The squared norm of ``roughness_root @ values`` is the integral of the squared second derivative.
    """

    knots: np.ndarray
    pieces: np.ndarray
    roughness_root: np.ndarray

    @classmethod
    def through(cls, knots: np.ndarray) -> "_Basis":
        widths = np.diff(knots)
        identity = np.eye(len(knots))
        first_diff = np.diff(identity, axis=0)
        slope_change = np.diff(first_diff / widths[:, None], axis=0)
        tridiagonal = (
            np.diag(widths[:-1] + widths[1:]) / 3
            + (np.diag(widths[1:-1], 1) + np.diag(widths[1:-1], -1)) / 6
        )
        curvature = np.pad(np.linalg.solve(tridiagonal, slope_change), ((1, 1), (0, 0)))

        left, right = (
            end_curvature * widths[:, None] ** 2 / 6
            for end_curvature in (curvature[:-1], curvature[1:])
        )
        pieces = np.stack(
            [identity[:-1], first_diff - 2 * left - right, 3 * left, right - left],
            axis=1,
        )
        return cls(
            knots,
            pieces,
            np.linalg.solve(np.linalg.cholesky(tridiagonal), slope_change),
        )

    def at(self, x: np.ndarray) -> np.ndarray:
        """Return the design matrix, with one row per ``x`` and one column per knot."""
        interval = np.searchsorted(self.knots[1:-1], x, side="right")
        normalized_x = (x - self.knots[interval]) / np.diff(self.knots)[interval]
        return np.einsum(
            "ip,ipk->ik", normalized_x[:, None] ** np.arange(4), self.pieces[interval]
        )


@dataclass(frozen=True)
class _NormalEquations:
    """The sufficient statistics ``X'X``, ``X'y`` and ``y'y`` over ``n`` points."""

    gram: np.ndarray
    moment: np.ndarray
    squares: float
    n: int


def _build_normal_equations(ranked_sums: DataFrame, basis: _Basis) -> _NormalEquations:
    interval = sum(
        (col("x") >= knot).cast("int") for knot in basis.knots[1:-1].tolist()
    )
    start, width = (
        lit(values.tolist())[col("stretch")]
        for values in (basis.knots, np.diff(basis.knots))
    )
    binned = ranked_sums.withColumn("stretch", interval).withColumn(
        "covered", (col("x") - start) / width
    )
    interval_sums = binned.groupBy("stretch").agg(
        array(*(F.sum(col("n") * F.pow("covered", power)) for power in range(7))).alias(
            "x_powers"
        ),
        array(
            *(F.sum(col("total") * F.pow("covered", power)) for power in range(4))
        ).alias("y_powers"),
        F.sum("squares").alias("squares"),
        F.sum("n").alias("n"),
    )
    interval_ids, x_powers, y_powers, squares, n = (
        np.array(column) for column in zip(*interval_sums.collect())
    )

    pieces = basis.pieces[interval_ids]
    power_products = x_powers[:, np.add.outer(np.arange(4), np.arange(4))]
    gram = np.einsum("spj,spq,sqk->jk", pieces, power_products, pieces)
    return _NormalEquations(
        gram, np.einsum("spj,sp->j", pieces, y_powers), squares.sum(), n.sum()
    )


def _solve_penalized(
    equations: _NormalEquations, roughness_root: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fitted knot values under the REML-optimal penalty, and a square root of their covariance matrix.

    In coordinates where ``X'X`` is the identity and the roughness matrix is diagonal, a penalty only shrinks each
    coefficient, so evaluating the likelihood for thousands of penalties takes a few array operations. The last two
    coordinates span the linear functions and are never shrunk.
    """
    whitening = np.linalg.inv(np.linalg.cholesky(equations.gram)).T
    _, singular_values, rotation = np.linalg.svd(roughness_root @ whitening)
    roughness = singular_values**2
    to_knot_values = whitening @ rotation.T
    ols_coefs = to_knot_values.T @ equations.moment
    ols_rss = max(equations.squares - ols_coefs @ ols_coefs, np.finfo(float).tiny)

    penalties = np.geomspace(
        1 / (_PENALTY_MARGIN * roughness.max()),
        _PENALTY_MARGIN / roughness.min(),
        _PENALTY_STEPS,
    )
    penalty_weights = penalties[:, None] * roughness
    shrinkage = penalty_weights / (1 + penalty_weights)
    penalized_rss = ols_rss + shrinkage @ ols_coefs[:-2] ** 2
    best_index = np.argmin(
        (equations.n - 2) * np.log(penalized_rss) - np.log(shrinkage).sum(axis=1)
    )

    filter_factors = np.append(1 / (1 + penalty_weights[best_index]), [1.0, 1.0])
    noise_variance = penalized_rss[best_index] / (equations.n - 2)
    return to_knot_values @ (filter_factors * ols_coefs), to_knot_values * np.sqrt(
        filter_factors * noise_variance
    )
