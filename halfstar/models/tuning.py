"""Regularization penalty tuning and model comparison.

A *score curve* is a small table with one row per penalty: ``lam``, ``n_scored`` and ``rmse``.
"""

import math
from collections.abc import Sequence

import numpy as np
from numpy.polynomial import Chebyshev
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, sqrt, struct, try_divide, when

from halfstar.functions.moments import sum_columns
from halfstar.functions.ratings import fold_number
from halfstar.models.sweep import Trial, sweep
from halfstar.operators.joins import tile_columns
from halfstar.operators.reshape import union_with_label
from halfstar.schema import RATING_COLUMNS
from halfstar.session import materialize_small_table, create_local_dataframe

# Penalties from 0 to 10 in steps of 0.1. Division avoids the rounding error that accumulates when adding 0.1.
PENALTY_GRID = tuple(step / 10 for step in range(101))

# The final model's holdout RMSE should be below this threshold.
TARGET_RMSE = 0.8649

# Errors within this tolerance are ties: they differ only because of floating-point summation order.
ERROR_TIE_TOLERANCE = 1e-12

SEARCH_FITS = 17

_VALIDATION_TRIAL = Trial(fit_parts=(0,), test_part=1)
_HOLDOUT_TRIAL = Trial(fit_parts=(0, 1), test_part=2, mean_parts=(0,))
_CURVE_SCHEMA = "lam double, n_scored bigint, rmse double"


def score_curve(
    train: DataFrame,
    test: DataFrame | Column,
    movies: DataFrame | None = None,
    penalties: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Compute the score curve of the five-factor model, or of the movie and user model if no catalog is given.

    ``test`` is either the ratings to score or a predicate selecting rows to hold out from ``train``. With a predicate,
    ``train`` may be tiled.
    """
    if isinstance(test, Column):
        parts = train.select(
            *RATING_COLUMNS,
            *tile_columns(train),
            when(test, 1).otherwise(0).alias("part"),
        )
    else:
        parts = _union_parts(train, test)
    scores = sweep(parts, [_VALIDATION_TRIAL], penalties, movies)
    return _to_rmse_curve(
        scores.filter(col("n_factors") == (2 if movies is None else 5))
    )


def best_score(curve: DataFrame) -> Row:
    """Return the row with the lowest RMSE, choosing the lowest penalty on ties or if nothing was scored."""
    return _select_best_row(curve.select("lam", "n_scored", "rmse").collect())


def cross_validate(
    ratings: DataFrame,
    movies: DataFrame | None = None,
    n_folds: int = 5,
    seed: int = 1,
    penalties: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Run k-fold cross-validation and return the pooled score curve; ``is_best`` flags the lowest RMSE.

    Folds are assigned by hashing user, movie and timestamp, so duplicate ratings cannot leak across folds.
    """
    trials = [
        Trial(tuple(part for part in range(n_folds) if part != fold), fold)
        for fold in range(n_folds)
    ]
    scores = sweep(
        ratings.withColumn("part", fold_number(n_folds, seed)),
        trials,
        penalties,
        movies,
    )
    by_penalty = scores.filter(
        col("n_factors") == (2 if movies is None else 5)
    ).groupBy("lam")
    rows = sorted(
        _to_rmse_curve(
            by_penalty.agg(*sum_columns("n_scored", "squared_error"))
        ).collect()
    )
    best = _select_best_row(rows)
    return create_local_dataframe(
        ratings.sparkSession,
        [(*row, row is best) for row in rows],
        f"{_CURVE_SCHEMA}, is_best boolean",
    )


def search_penalty(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame | None = None,
    max_penalty: float = 10.0,
    n_fits: int = SEARCH_FITS,
) -> DataFrame:
    """Return one row with the best penalty in ``[0, max_penalty]`` and its score, using ``n_fits`` fits in one sweep.

    The squared error is a rational function of the penalty with no pole above -1. In ``log(1 + penalty)`` it is smooth
    enough that Chebyshev interpolation on a few nodes matches it to rounding error, including local minima. The
    trailing coefficients serve as a convergence check; if it fails, the candidate penalty is scored with an extra fit.
    """
    log_upper_bound = math.log1p(max_penalty)
    nodes = log_upper_bound * (1 - np.cos(np.linspace(0, math.pi, n_fits))) / 2
    node_scores = sorted(
        score_curve(train, test, movies, np.expm1(nodes).clip(0, max_penalty)).collect()
    )
    best = _select_best_row(node_scores)

    if best.rmse is not None:
        mse_polynomial = Chebyshev.fit(
            nodes, [row.rmse**2 for row in node_scores], n_fits - 1
        )
        log_penalties, mse = mse_polynomial.linspace(100_001)
        lam = min(math.expm1(log_penalties[mse.argmin()]), max_penalty)
        rmse = math.sqrt(max(mse.min(), 0.0))
        if np.abs(mse_polynomial.coef[-2:]).max() > 100 * ERROR_TIE_TOLERANCE * rmse:
            best = _select_best_row(
                [best, score_curve(train, test, movies, [lam]).first()]
            )
        elif rmse < best.rmse - ERROR_TIE_TOLERANCE:
            best = (lam, best.n_scored, rmse)
    return create_local_dataframe(train.sparkSession, [best], _CURVE_SCHEMA)


def study_curves(
    train: DataFrame,
    validation: DataFrame,
    holdout: DataFrame,
    movies: DataFrame,
    penalties: Sequence[float] = PENALTY_GRID,
) -> DataFrame:
    """Compute all of a study's score curves in one sweep, labeled by a ``curve`` column. Penalty 0 is always included.

    ``two_factor`` and ``five_factor`` are fitted on ``train`` and scored on ``validation``. ``mean`` is a single
    baseline row with a null penalty that scores the training mean on the same rows as ``two_factor``. ``holdout``
    refits the five-factor model on both sets, still centered on the training mean, and scores ``holdout``.
    """
    trials = [_VALIDATION_TRIAL, _HOLDOUT_TRIAL]
    scores = sweep(
        _union_parts(train, validation, holdout),
        trials,
        sorted({0.0, *penalties, math.inf}),
        movies,
    )

    def select_curve(trial: Trial, n_factors: int) -> DataFrame:
        return _to_rmse_curve(
            scores.filter(
                (col("trial") == trials.index(trial)) & (col("n_factors") == n_factors)
            )
        )

    is_finite = col("lam") < math.inf
    curves = {
        "mean": select_curve(_VALIDATION_TRIAL, 2)
        .filter(~is_finite)
        .withColumn("lam", lit(None).cast("double")),
        "two_factor": select_curve(_VALIDATION_TRIAL, 2).filter(is_finite),
        "five_factor": select_curve(_VALIDATION_TRIAL, 5).filter(is_finite),
        "holdout": select_curve(_HOLDOUT_TRIAL, 5).filter(is_finite),
    }
    return materialize_small_table(union_with_label(curves, "curve"))


def leaderboard(curves: DataFrame) -> DataFrame:
    """Compare the models from :func:`study_curves`; ``gain`` is the relative RMSE reduction over the mean baseline."""
    rows_by_curve = _collect_by_curve(curves)
    validation_scores = {
        "mean": rows_by_curve["mean"][0],
        "two_factor": min(rows_by_curve["two_factor"]),
        "five_factor": min(rows_by_curve["five_factor"]),
        "two_factor_tuned": _select_best_row(rows_by_curve["two_factor"]),
        "five_factor_tuned": _select_best_row(rows_by_curve["five_factor"]),
    }
    baseline_rmse = validation_scores["mean"].rmse
    leaderboard_rows = [
        (
            name,
            *row,
            (
                1 - row.rmse / baseline_rmse
                if baseline_rmse and row.rmse is not None
                else None
            ),
        )
        for name, row in validation_scores.items()
    ]
    leaderboard_rows.append(
        ("final_holdout", *_select_best_row(rows_by_curve["holdout"]), None)
    )
    return create_local_dataframe(
        curves.sparkSession,
        leaderboard_rows,
        f"model_name string, {_CURVE_SCHEMA}, gain double",
    )


def holdout_evaluation(
    curves: DataFrame, target_rmse: float = TARGET_RMSE
) -> DataFrame:
    """Compare the holdout RMSE from :func:`study_curves` with ``target_rmse`` for two choices of penalty.

    ``validation_best`` is the unbiased estimate. ``holdout_best`` is tuned on the holdout set itself and is optimistic.
    """
    rows_by_curve = _collect_by_curve(curves)
    tuned_penalty = _select_best_row(rows_by_curve["five_factor"]).lam
    choices = {
        "holdout_best": _select_best_row(rows_by_curve["holdout"]),
        "validation_best": next(
            row for row in rows_by_curve["holdout"] if row.lam == tuned_penalty
        ),
    }
    results = [
        (choice, *row, row.rmse is not None and row.rmse < target_rmse)
        for choice, row in choices.items()
    ]
    return create_local_dataframe(
        curves.sparkSession,
        results,
        f"choice string, {_CURVE_SCHEMA}, meets_target boolean",
    )


def _union_parts(*parts: DataFrame) -> DataFrame:
    return union_with_label(
        {part_no: part.select(*RATING_COLUMNS) for part_no, part in enumerate(parts)},
        "part",
    )


def _to_rmse_curve(scores: DataFrame) -> DataFrame:
    return scores.select(
        "lam", "n_scored", sqrt(try_divide("squared_error", "n_scored")).alias("rmse")
    )


def _collect_by_curve(curves: DataFrame) -> dict[str, list[Row]]:
    rows_by_curve = {}
    for name, row in curves.select(
        "curve", struct("lam", "n_scored", "rmse")
    ).collect():
        rows_by_curve.setdefault(name, []).append(row)
    return rows_by_curve


def _select_best_row(rows: Sequence[Row]) -> Row:
    min_rmse = min((row.rmse for row in rows if row.rmse is not None), default=None)
    tied_rows = (
        rows
        if min_rmse is None
        else [
            row
            for row in rows
            if row.rmse is not None and row.rmse <= min_rmse + ERROR_TIE_TOLERANCE
        ]
    )
    return min(tied_rows, key=lambda row: row.lam)
