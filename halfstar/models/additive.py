"""Additive model that predicts a rating as the global mean ``mu`` plus one effect per factor.

Factors are fitted sequentially, in one pass, each on the residuals of the earlier ones::

    effect(value) = sum(rating - mu - earlier effects) / (n + penalty)    over the n ratings with that value

The penalty shrinks effects estimated from few ratings toward zero. Predictions are not clipped to the rating scale.
"""

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, isnull, lit

from halfstar.functions.moments import mean, shrunk_effect, sum_columns
from halfstar.functions.times import utc_year
from halfstar.models.effects import (
    BOUNDED_FACTORS,
    CATALOG_FACTORS,
    FIVE_FACTORS,
    MOVIE,
    TWO_FACTORS,
    USER,
    attach_effects,
    effect_column,
    effect_sum,
    needs_catalog,
    aggregate_residuals,
)
from halfstar.operators.joins import (
    fits_broadcast,
    find_hot_keys_by_column,
    prefilter_lookup_table,
    tile_columns,
    tiled,
)
from halfstar.operators.reshape import union_with_label
from halfstar.session import run_concurrently, materialize_small_table
from halfstar.sources.output import OutputFolder
from halfstar.sources.scratch import materialize

# Regularisation penalty to use when none has been tuned.
DEFAULT_PENALTY = 3.0

_MODEL_FILE = "model.json"


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. ``effects`` holds a table per factor, in fitting order; ``mu`` is None for empty input."""

    mu: float | None
    penalty: float
    effects: Mapping[str, DataFrame]

    @property
    def factors(self) -> tuple[str, ...]:
        """The factors in fitting order."""
        return tuple(self.effects)

    def mu_column(self) -> Column:
        """Return ``mu`` as a literal double column."""
        return lit(self.mu).cast("double")

    def explain(
        self, df: DataFrame, movies: DataFrame | None = None, with_counts: bool = False
    ) -> DataFrame:
        """Add each factor's value and effect to a DataFrame with ``user_id``, ``movie_id`` and timestamp ``ts``.

        An effect is null if its value was unseen in training. ``movies`` is required only for catalog factors.
        ``with_counts`` also adds the number of ratings that each effect was estimated from.
        """
        effects, counts = dict(self.effects), dict(self.effects)
        id_effects = {
            key: prefilter_lookup_table(effects[key], df, key)
            for key in TWO_FACTORS
            if key in effects
        }
        effects |= id_effects
        catalog = _require_catalog(self.factors, df, movies)
        if catalog is not None:
            catalog = prefilter_lookup_table(catalog, df, MOVIE)
        if not all(
            fits_broadcast(table)
            for table in (*id_effects.values(), catalog)
            if table is not None
        ):
            counts |= find_hot_keys_by_column(df, *TWO_FACTORS)
        with_year = df.withColumn("rating_year", utc_year("ts"))
        return attach_effects(with_year, effects, counts, catalog, with_counts).drop(
            "rating_year"
        )

    def predict(self, df: DataFrame, movies: DataFrame | None = None) -> DataFrame:
        """Add a ``prediction`` column, which is null if any of the row's factor values was unseen in training."""
        prediction = self.mu_column() + effect_sum(self.factors)
        return self.explain(df, movies).select(
            *df.columns, prediction.alias("prediction")
        )

    def predict_all(self, df: DataFrame, movies: DataFrame | None = None) -> DataFrame:
        """Add a ``prediction`` that uses a zero effect for unseen factor values, and their count ``n_unseen``."""
        prediction = self.mu_column() + effect_sum(self.factors, unseen=0.0)
        n_unseen = sum(
            isnull(effect_column(factor)).cast("int") for factor in self.factors
        )
        with_effects = self.explain(df, movies)
        return with_effects.select(
            *df.columns, prediction.alias("prediction"), n_unseen.alias("n_unseen")
        )

    def effect_table(self) -> DataFrame:
        """Union all effects into one table: ``factor``, ``factor_value`` as a string, ``n``, ``effect`` and ``mu``."""
        tables_by_factor = {
            factor: table.select(
                col(factor).cast("string").alias("factor_value"), "n", "effect"
            )
            for factor, table in self.effects.items()
        }
        return union_with_label(tables_by_factor, "factor").withColumn(
            "mu", self.mu_column()
        )

    def save(self, folder: OutputFolder) -> None:
        """Write a Parquet table per factor, then a JSON file with ``mu``, the penalty and the factor order."""
        run_concurrently(
            folder.spark,
            *(
                partial(folder.table, factor, table)
                for factor, table in self.effects.items()
            ),
        )
        folder.document(
            _MODEL_FILE,
            {"mu": self.mu, "penalty": self.penalty, "factors": self.factors},
        )

    @classmethod
    def load(cls, folder: OutputFolder) -> "AdditiveModel":
        """Load a saved model."""
        metadata = folder.read_document(_MODEL_FILE)
        return cls(
            metadata["mu"],
            metadata["penalty"],
            {factor: folder.read(factor) for factor in metadata["factors"]},
        )


def fit_additive(
    ratings: DataFrame,
    factors: Sequence[str],
    movies: DataFrame | None = None,
    penalty: float = 0.0,
    centre_on: DataFrame | None = None,
    weight: Column | None = None,
) -> AdditiveModel:
    """Fit the model on valid ratings.

    Five factors need only three passes over the ratings: once only catalog factors remain, the ratings are
    pre-aggregated to one row per combination of their values, and the remaining stages run on that aggregate. If the
    effects are too large to broadcast, the passes share one shuffle of the ratings.

    Args:
        factors: Any of ``FIVE_FACTORS``, in any order. The order affects the result.
        movies: The movie catalog, required for catalog factors.
        centre_on: The valid ratings used to compute ``mu``. Defaults to the training ratings.
        weight: A positive sample weight per rating. If set, ``n`` in the effect tables is the sum of weights.
    """
    _validate_settings(factors, penalty)
    catalog = _require_catalog(factors, ratings.select(*TWO_FACTORS), movies)
    moments = (
        {"total": col("rating")}
        if weight is None
        else {"n": weight, "total": weight * col("rating")}
    )
    groups = ratings.select(
        *(value.alias(name) for name, value in moments.items()),
        *TWO_FACTORS,
        *tile_columns(ratings),
        utc_year("ts").alias("rating_year"),
    )
    joins_both_ids = USER in factors and len(factors) > 2
    with (
        tiled(groups, TWO_FACTORS) if joins_both_ids else nullcontext(groups)
    ) as train_df:
        with_counts = (
            train_df.withColumn("n", lit(1).cast("bigint"))
            if weight is None
            else train_df
        )
        return _fit_sequentially(with_counts, factors, catalog, penalty, centre_on)


def _fit_sequentially(
    groups: DataFrame,
    factors: Sequence[str],
    catalog: DataFrame | None,
    penalty: float,
    centre_on: DataFrame | None,
) -> AdditiveModel:
    mu = None if centre_on is None else mean_rating(centre_on)
    effects, effects_to_subtract = {}, {}
    for position, factor in enumerate(factors):
        remaining = factors[position:]
        if (
            len(remaining) > 1
            and set(remaining) <= set(CATALOG_FACTORS)
            and needs_catalog(remaining, groups)
        ):
            groups = materialize(
                aggregate_residuals(groups, effects_to_subtract, remaining, catalog)
            )
            effects_to_subtract = {}
        totals = aggregate_residuals(groups, effects_to_subtract, [factor], catalog)
        totals = (
            materialize_small_table(totals)
            if factor in BOUNDED_FACTORS
            else materialize(totals)
        )
        if position == 0 and centre_on is None:
            mu = totals.agg(*sum_columns("n", "total")).select(mean()).first()[0]
        effects[factor] = totals.select(
            factor, "n", shrunk_effect(mu, penalty).alias("effect")
        )
        effects_to_subtract[factor] = effects[factor]
    return AdditiveModel(mu, float(penalty), effects)


def mean_rating(ratings: DataFrame) -> float | None:
    """Return the mean of valid ratings, or None if there are none."""
    return ratings.agg(avg("rating")).first()[0]


def _validate_settings(factors: Sequence[str], penalty: float) -> None:
    if (
        not factors
        or len(set(factors)) < len(factors)
        or not set(factors) <= set(FIVE_FACTORS)
    ):
        raise ValueError(
            f"factors must be one or more different names from {FIVE_FACTORS}, not {factors}"
        )
    if not penalty >= 0:
        raise ValueError("the penalty must not be negative")


def _require_catalog(
    factors: Sequence[str], df: DataFrame, movies: DataFrame | None
) -> DataFrame | None:
    if not needs_catalog(factors, df):
        return None
    if movies is None:
        raise ValueError(f"the factors {CATALOG_FACTORS} need the catalog")
    return movies
