"""Expanding-window backtest: each year is scored by a five-factor model trained on all earlier years.

A random split leaks future data into training. This backtest measures the error that production would have seen.

All yearly models are fitted together, in the same three passes that a single model takes. Rows have one residual
column per model, and each effect table has an array with one entry per model. Valid timestamps span 69 years, which
bounds both. The last pass aggregates the ratings into one cell per year and combination of catalog factors, and keeps
the mean and variance of their errors, so scoring needs no further pass.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    get,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from halfstar.functions.moments import sum_columns
from halfstar.models.additive import DEFAULT_PENALTY
from halfstar.models.effects import (
    AGE,
    CATALOG_FACTORS,
    MOVIE,
    TWO_FACTORS,
    USER,
    effect_column,
    effect_sum,
    join_factor_table,
)
from halfstar.operators.features import movie_age, movie_features
from halfstar.operators.joins import lookup_join, tiled
from halfstar.operators.summaries import as_moments, roll_up
from halfstar.session import create_local_dataframe
from halfstar.sources.scratch import materialize

_YEAR_COLUMN = "rating_year"
_SCORES_SCHEMA = "rating_year int, n_fitted bigint, n_rows bigint, rmse double, rmse_mean double, n_known bigint, rmse_known double"


def backtest_by_year(
    ratings: DataFrame, movies: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Return error metrics for each year of valid ratings but the first, using a model trained on all earlier years.

    ``rmse`` covers all of the year's rows, with a zero effect for unseen values. ``rmse_mean`` is the baseline error of
    the training mean, and ``rmse_known`` covers the ``n_known`` rows whose user and movie were both seen in training.
    """
    moments = as_moments(ratings)
    yearly = sorted(roll_up(moments, _YEAR_COLUMN).collect())
    if len(yearly) < 2:
        return create_local_dataframe(ratings.sparkSession, [], _SCORES_SCHEMA)
    years = [row[_YEAR_COLUMN] for row in yearly[1:]]
    counts = list(accumulate(row.n for row in yearly[:-1]))
    means = [
        total / n for total, n in zip(accumulate(row.total for row in yearly), counts)
    ]
    models = _YearlyModels(years, means, penalty)
    with tiled(
        moments.select(*TWO_FACTORS, _YEAR_COLUMN, "rating"),
        TWO_FACTORS,
        width=len(years),
    ) as tiled_ratings:
        cells = models.cells(tiled_ratings, movies)
    scored = models.with_catalog_effects(cells).filter(col(_YEAR_COLUMN) >= years[0])

    def rmse(errors: Column) -> Column:
        bias = errors["mean"] - effect_sum(CATALOG_FACTORS, unseen=0.0)
        return sqrt(
            try_divide(
                F.sum(errors["n"] * (errors["variance"] + bias**2)), F.sum(errors["n"])
            )
        )

    return scored.groupBy(
        _YEAR_COLUMN, models.own(lit(counts)).cast("bigint").alias("n_fitted")
    ).agg(
        F.sum("n").alias("n_rows"),
        rmse(col("errors")).alias("rmse"),
        sqrt(F.sum("squared_deviation") / F.sum("n")).alias("rmse_mean"),
        F.sum("known_errors.n").alias("n_known"),
        rmse(col("known_errors")).alias("rmse_known"),
    )


def _error_stats(error: Column) -> Column:
    return struct(
        count(error).alias("n"),
        avg(error).alias("mean"),
        var_pop(error).alias("variance"),
    )


@dataclass(frozen=True)
class _YearlyModels:
    """One model per entry in ``years``, trained on all earlier years and centred on the matching entry of ``means``."""

    years: Sequence[int]
    means: Sequence[float]
    penalty: float

    @property
    def lefts(self) -> list[str]:
        """The names of the residual sum columns, one per model."""
        return [f"left_{year}" for year in self.years]

    def own(self, per_model: Column) -> Column:
        """Select the array element for the model that scores the row's year; null for the first year."""
        return get(
            per_model,
            array_position(lit(self.years), col(_YEAR_COLUMN)).cast("int") - 1,
        )

    def cells(self, ratings: DataFrame, movies: DataFrame) -> DataFrame:
        """Fit movie and user effects, then aggregate residuals and error statistics by year and catalog factors."""
        initial_columns = {
            residual_col: when(col(_YEAR_COLUMN) < year, col("rating") - mean)
            for residual_col, year, mean in zip(self.lefts, self.years, self.means)
        }
        initial_columns["n"] = lit(1).cast("bigint")
        movie_effects = self._effects(ratings.withColumns(initial_columns), MOVIE)
        with_movie_effects = lookup_join(
            ratings, MOVIE, movie_effects.drop("n"), counts=movie_effects
        )
        user_effects = self._effects(
            self._subtract(with_movie_effects.withColumns(initial_columns), MOVIE), USER
        )

        df = lookup_join(ratings, USER, user_effects.drop("n"), counts=user_effects)
        df = lookup_join(
            df,
            MOVIE,
            movie_effects.drop("n"),
            movie_features(movies).drop("title"),
            counts=movie_effects,
        )
        df = self._subtract(
            self._subtract(df.withColumns(initial_columns), MOVIE), USER
        ).withColumn(AGE, movie_age(col(_YEAR_COLUMN)))
        deviation = col("rating") - self.own(lit(self.means))
        error_aggs = [
            F.sum(deviation**2).alias("squared_deviation"),
            _error_stats(deviation - effect_sum(TWO_FACTORS, unseen=0.0)).alias(
                "errors"
            ),
            _error_stats(deviation - effect_sum(TWO_FACTORS)).alias("known_errors"),
        ]
        return materialize(
            df.groupBy(*CATALOG_FACTORS, _YEAR_COLUMN).agg(
                *sum_columns("n", *self.lefts), *error_aggs
            )
        )

    def with_catalog_effects(self, cells: DataFrame) -> DataFrame:
        """Fit the catalog factors, and add to each cell the effects from the model that scores its year."""
        for factor in CATALOG_FACTORS:
            effects = self._effects(cells, factor)
            cells = self._subtract(
                join_factor_table(cells, factor, effects.drop("n"), effects), factor
            )
        return cells

    def _effects(self, groups: DataFrame, factor: str) -> DataFrame:
        """Return each factor value's rating count ``n`` and array of per-model effects, null where it was unseen."""

        def estimate_effect(residual_col: str, year: int) -> Column:
            return F.sum(residual_col) / (
                F.sum(when(col(_YEAR_COLUMN) < year, col("n"))) + self.penalty
            )

        effects = array(*map(estimate_effect, self.lefts, self.years)).alias(
            f"{factor}_effects"
        )
        return materialize(groups.groupBy(factor).agg(*sum_columns("n"), effects))

    def _subtract(self, groups: DataFrame, factor: str) -> DataFrame:
        """Subtract a factor's joined effects from the residuals, keeping the one from the model that scores the row."""
        effects = col(f"{factor}_effects")
        residuals = {
            name: col(name) - col("n") * effects[index]
            for index, name in enumerate(self.lefts)
        }
        return groups.withColumns(
            {**residuals, effect_column(factor): self.own(effects)}
        ).drop(effects)
