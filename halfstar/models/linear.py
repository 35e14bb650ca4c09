"""Ordinary least squares on a small number of numeric features."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, covar_pop, log10

from halfstar.functions.times import utc_year
from halfstar.operators.features import movie_features
from halfstar.operators.joins import count_by_key, lookup_join
from halfstar.session import run_concurrently, create_local_dataframe
from halfstar.sources.scratch import materialize

POPULARITY_TERMS = ("intercept", "age", "release_year", "log_movie_n", "log_user_n")

# Features are treated as collinear if their correlation matrix has an eigenvalue below this threshold.
_COLLINEARITY_TOLERANCE = 1e-11


class LinearFit(NamedTuple):
    """A fit on ``n`` rows. If the solution is not unique, ``coefficients`` is empty and ``rmse`` is ``None``."""

    n: int
    coefficients: dict[str, float]
    rmse: float | None


def popularity_regression(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Regress the rating on age, release year and the base-10 logarithms of the movie's and user's rating counts.

    Returns one row per ``term`` with its ``coefficient``, and the fit's ``n`` and ``rmse``. Rows without a release year
    are excluded from the fit but included in their user's rating count.
    """
    features = ["rating_year", "release_year", "log_movie_n", "log_user_n"]
    n, coefficients, rmse = least_squares(
        _with_rating_counts(ratings, movies).dropna(subset="release_year"),
        features,
        "rating",
    )
    if coefficients:
        # Age is nearly collinear with release year and would lose precision, so convert from the equivalent rating-year fit.
        coefficients["age"] = coefficients["rating_year"]
        coefficients["release_year"] += coefficients["rating_year"]
    terms = [(term, coefficients.get(term), n, rmse) for term in POPULARITY_TERMS]
    return create_local_dataframe(
        ratings.sparkSession,
        terms,
        "term string, coefficient double, n bigint, rmse double",
    )


def least_squares(df: DataFrame, features: Sequence[str], target: str) -> LinearFit:
    """Regress ``target`` on ``features`` with an ``intercept``. The columns must not contain nulls.

    A single aggregation computes the means and covariances. Centering keeps them accurate for features far from zero.
    """
    columns = [*features, target]
    upper_indices = np.triu_indices(len(columns))
    n, means, covariances = df.agg(
        count("*"),
        array(*map(avg, columns)),
        array(*(covar_pop(columns[i], columns[j]) for i, j in zip(*upper_indices))),
    ).first()
    if n <= len(features):
        return LinearFit(n, {}, None)

    covariance = np.zeros((len(columns), len(columns)))
    covariance[upper_indices] = covariance.T[upper_indices] = covariances
    slopes = _solve_slopes(covariance[:-1, :-1], covariance[:-1, -1])
    if slopes is None:
        return LinearFit(n, {}, None)
    coefficients = {
        "intercept": means[-1] - slopes @ means[:-1],
        **dict(zip(features, slopes)),
    }
    return LinearFit(
        n,
        coefficients,
        math.sqrt(max(covariance[-1, -1] - slopes @ covariance[:-1, -1], 0.0)),
    )


def _with_rating_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    years = movie_features(movies).select("movie_id", "release_year")
    movie_counts, user_counts = run_concurrently(
        ratings.sparkSession,
        lambda: materialize(
            count_by_key(ratings, "movie_id").join(years, "movie_id", "left")
        ),
        lambda: materialize(count_by_key(ratings, "user_id")),
    )
    df = ratings.select(
        "user_id", "movie_id", "rating", utc_year("ts").alias("rating_year")
    )
    for key, counts, name in (
        ("movie_id", movie_counts, "log_movie_n"),
        ("user_id", user_counts, "log_user_n"),
    ):
        df = lookup_join(
            df, key, counts.withColumn(name, log10("n")).drop("n"), counts=counts
        )
    return df


def _solve_slopes(feature_cov: np.ndarray, target_cov: np.ndarray) -> np.ndarray | None:
    stddev = np.sqrt(np.diag(feature_cov))
    if not stddev.all():
        return None
    correlation = feature_cov / np.outer(stddev, stddev)
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_TOLERANCE:
        return None
    return np.linalg.solve(correlation, target_cov / stddev) / stddev
