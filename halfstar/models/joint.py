"""Fit the additive model as a single ridge regression over all factor levels, independent of factor order.

The loss is the sum over ratings of ``(rating - mu - effects) ** 2``, plus the penalty times the sum of all squared
effects; ``mu`` is fixed at the mean rating. It is minimized by the conjugate gradient method, which, unlike
backfitting, does not stall when one account or one group of duplicates dominates the data.

Genres and release year are determined by the movie, which makes the normal equations nearly singular. The model is
therefore reparameterized: a movie's unknown is the sum of its three effects, and one prior row per movie penalizes the
part not explained by genres and year. The loss is equivalent and converges in about a third of the iterations.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from halfstar.functions.moments import mean, sum_or_zero, sum_columns
from halfstar.functions.times import utc_year
from halfstar.models import conjugate_gradient
from halfstar.models.additive import DEFAULT_PENALTY, AdditiveModel
from halfstar.models.effects import (
    AGE,
    GENRES,
    MOVIE,
    RELEASE_YEAR,
    TWO_FACTORS,
    USER,
    attach_effects,
    effect_column,
    effect_sum,
    join_factor_table,
    needs_catalog,
)
from halfstar.operators.features import movie_age, movie_features
from halfstar.operators.joins import tile_columns
from halfstar.operators.reshape import union_all
from halfstar.operators.summaries import as_moments, roll_up_by_movie, roll_up
from halfstar.session import run_concurrently, create_local_dataframe
from halfstar.sources.scratch import materialize

_log = logging.getLogger(__name__)

MAX_ITERATIONS = 500

_MOVIE_ATTRIBUTES = (GENRES, RELEASE_YEAR)


class IterationState(NamedTuple):
    """Solver state after an iteration. ``deviation`` is the largest change from refitting any single unknown."""

    iteration: int
    loss: float
    deviation: float


StoppingCriterion = Callable[[Sequence[IterationState]], bool]


def effects_converged(tolerance: float = 0.0009) -> StoppingCriterion:
    """Stop when refitting any one effect, with the others fixed, would change it by at most ``tolerance``."""
    return lambda history: history[-1].deviation <= tolerance


def loss_converged(
    tolerance: float = 0.00025, min_iterations: int = 10
) -> StoppingCriterion:
    """Stop when the relative loss reduction over the second half of the iterations is at most ``tolerance``.

    This reduction is the usual estimate of the optimality gap at the halfway iteration.
    """

    def has_converged(history: Sequence[IterationState]) -> bool:
        latest = history[-1]
        halfway = history[history[-1].iteration // 2]
        return (
            latest.iteration >= min_iterations
            and halfway.loss - latest.loss <= tolerance * latest.loss
        )

    return has_converged


@dataclass(frozen=True)
class JointFit:
    """A jointly fitted model, and a table with the ``loss`` and ``deviation`` after each ``iteration``."""

    model: AdditiveModel
    progress: DataFrame


def fit_jointly(
    ratings: DataFrame,
    has_converged: StoppingCriterion,
    movies: DataFrame | None = None,
    penalty: float = DEFAULT_PENALTY,
) -> JointFit:
    """Fit all five factors, or only movie and user if no catalog is given, until ``has_converged`` returns true."""
    if not penalty > 0:
        raise ValueError(
            "a joint fit needs a positive penalty, or its effects are not unique"
        )
    moments = as_moments(ratings)
    levels = _factor_levels(moments, movies)
    mu, initial_loss = (
        roll_up(levels[MOVIE])
        .select(mean(), col("squares") - col("total") * mean())
        .first()
    )
    history = []

    def on_iteration(estimate: conjugate_gradient.Estimate) -> bool:
        history.append(
            IterationState(
                len(history), (initial_loss or 0.0) - estimate.gain, estimate.deviation
            )
        )
        _log.info("iteration %d: loss %.6f, largest deviation %.6f", *history[-1])
        if len(history) > MAX_ITERATIONS and not has_converged(history):
            raise RuntimeError(f"the fit has not settled: {history[-1]}")
        return has_converged(history)

    unknowns = union_all(
        _diagonal_and_rhs(factor, table, mu, penalty)
        for factor, table in levels.items()
    )
    solution = conjugate_gradient.solve(
        unknowns, _design_terms(moments, levels, penalty), on_iteration
    ).solution
    progress = create_local_dataframe(
        ratings.sparkSession, history, "iteration int, loss double, deviation double"
    )
    return JointFit(AdditiveModel(mu, penalty, _effects(levels, solution)), progress)


def excess_loss_bound(
    model: AdditiveModel, ratings: DataFrame, movies: DataFrame | None = None
) -> float:
    """Return a guaranteed upper bound on the optimality gap of a model that covers every level in ``ratings``.

    The loss is strongly convex, with curvature of at least the penalty. The gap is therefore at most the squared
    residual of the ridge equations divided by the penalty, which takes one pass over the ratings. Movie-level effects
    are joined as a single offset, and the residuals for genres and years are rolled up from the per-movie sums.
    """
    df = ratings.withColumn("error", col("rating") - model.mu_column())
    row_effects = dict(model.effects)
    movie_effects = {}
    if needs_catalog(model.factors, ratings):
        movie_effects = {
            factor: row_effects.pop(factor)
            for factor in (MOVIE, *_MOVIE_ATTRIBUTES)
            if factor in row_effects
        }
        rated_movies = movie_effects.get(MOVIE, ratings).select(MOVIE).distinct()
        rated_movies = rated_movies.join(
            movie_features(movies).drop("title"), MOVIE, "left"
        )
        rated_movies = materialize(
            attach_effects(
                rated_movies, movie_effects, counts=movie_effects, movies=None
            )
        )
        offsets = rated_movies.select(
            MOVIE, RELEASE_YEAR, effect_sum(movie_effects).alias("offset")
        )
        df = join_factor_table(df, MOVIE, offsets, counts=movie_effects.get(MOVIE))
        df = df.withColumns(
            {AGE: movie_age(utc_year("ts")), "error": col("error") - col("offset")}
        )
    errors = attach_effects(df, row_effects, row_effects, movies=None).withColumn(
        "error", col("error") - effect_sum(row_effects)
    )
    if movie_effects:
        sums = materialize(_residual_sums(errors, row_effects, MOVIE))
        movie_sums = _residual_sums(
            sums.select(MOVIE, "error").join(rated_movies, MOVIE), movie_effects
        )
        equations = sums.unionByName(movie_sums, allowMissingColumns=True)
    else:
        equations = _residual_sums(errors, row_effects)
    residual = col("error") - model.penalty * effect_sum(model.factors, unseen=0.0)
    is_fitted = coalesce(*map(effect_column, model.factors)).isNotNull()
    return (
        equations.filter(is_fitted).agg(sum_or_zero(residual**2)).first()[0]
        / model.penalty
    )


def _residual_sums(errors: DataFrame, factors: Iterable[str], *keys: str) -> DataFrame:
    """Sum ``error`` per level of each factor, keeping its effect, and separately by each of the extra ``keys``."""
    grouping_sets = [[factor, effect_column(factor)] for factor in factors] + [
        [key] for key in keys
    ]
    return errors.groupingSets(grouping_sets, *chain(*grouping_sets)).agg(
        *sum_columns("error")
    )


def _factor_levels(
    moments: DataFrame, movies: DataFrame | None
) -> dict[str, DataFrame]:
    """Build a table per factor with one row per level, holding its sums and an ``id`` unique across all factors."""
    tables = {MOVIE: roll_up(moments, MOVIE), USER: roll_up(moments, USER)}
    if movies is not None:
        yearly = materialize(
            roll_up_by_movie(moments, movies, "rating_year").drop("title")
        )
        per_movie = roll_up(yearly, MOVIE, *_MOVIE_ATTRIBUTES)
        genres, years = (
            per_movie.groupBy(key).agg(*sum_columns("n"), count("*").alias("n_movies"))
            for key in _MOVIE_ATTRIBUTES
        )
        tables |= {
            MOVIE: per_movie,
            GENRES: genres,
            AGE: roll_up(yearly, AGE),
            RELEASE_YEAR: years,
        }

    indexing_jobs = [
        partial(conjugate_gradient.numbered, table, factor, factor_index)
        for factor_index, (factor, table) in enumerate(tables.items())
    ]
    return dict(zip(tables, run_concurrently(moments.sparkSession, *indexing_jobs)))


def _diagonal_and_rhs(
    factor: str, levels: DataFrame, mu: float | None, penalty: float
) -> DataFrame:
    """Return the diagonal and right-hand side of the normal equations. Genres and years occur only in prior rows."""
    if factor in _MOVIE_ATTRIBUTES:
        diagonal = (col("n_movies") + 1) * float(penalty)
        rhs = lit(0.0)
    else:
        diagonal = col("n") + float(penalty)
        rhs = col("total") - col("n") * lit(mu).cast("double")
    return levels.select("id", diagonal.alias("diagonal"), rhs.alias("target"))


def _design_terms(
    moments: DataFrame, levels: Mapping[str, DataFrame], penalty: float
) -> list[tuple[DataFrame, float]]:
    """Build the sparse design matrix blocks: the ids of the unknowns in each rating or prior row, and their weight."""

    def join_level_id(df: DataFrame, factor: str, *extra_columns: str) -> DataFrame:
        ids = levels[factor].select(
            factor, col("id").alias(f"id_of_{factor}"), *extra_columns
        )
        return join_factor_table(df, factor, ids, counts=levels[factor])

    def select_ids(df: DataFrame, *factors: str) -> DataFrame:
        return df.select(*(f"id_of_{factor}" for factor in factors))

    ratings = moments.select(USER, MOVIE, "rating_year", *tile_columns(moments))
    if AGE not in levels:
        return [
            (
                select_ids(
                    join_level_id(join_level_id(ratings, MOVIE), USER), MOVIE, USER
                ),
                1.0,
            )
        ]
    with_age = join_level_id(ratings, MOVIE, RELEASE_YEAR).withColumn(
        AGE, movie_age(col("rating_year"))
    )
    priors = levels[MOVIE].select(col("id").alias(f"id_of_{MOVIE}"), *_MOVIE_ATTRIBUTES)
    return [
        (
            select_ids(
                join_level_id(join_level_id(with_age, AGE), USER), MOVIE, USER, AGE
            ),
            1.0,
        ),
        (
            select_ids(
                join_level_id(join_level_id(priors, GENRES), RELEASE_YEAR),
                MOVIE,
                *_MOVIE_ATTRIBUTES,
            ),
            penalty,
        ),
    ]


def _effects(
    levels: Mapping[str, DataFrame], solution: DataFrame
) -> dict[str, DataFrame]:
    """Build the effect tables: negate the genres and year unknowns, then subtract those effects from each movie's."""
    solved = {
        factor: table.join(solution, "id").withColumn(
            "effect", col("value") * (-1 if factor in _MOVIE_ATTRIBUTES else 1)
        )
        for factor, table in levels.items()
    }
    effects = {
        factor: table.select(factor, "n", "effect") for factor, table in solved.items()
    }
    attribute_effects = {
        factor: materialize(effects[factor])
        for factor in _MOVIE_ATTRIBUTES
        if factor in effects
    }
    joined = attach_effects(
        solved[MOVIE], attribute_effects, counts=attribute_effects, movies=None
    )
    movie_effect = (col("effect") - effect_sum(attribute_effects)).alias("effect")
    return (
        effects | attribute_effects | {MOVIE: joined.select(MOVIE, "n", movie_effect)}
    )
