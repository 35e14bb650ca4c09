"""Resample a corpus to target domain weights using probabilistic domain membership.

A classifier fitted on labelled documents assigns each document a posterior over the domains. If document ``i`` has
``n[i]`` tokens and is sampled ``rate[i]`` times on average, the expected token count for domain ``d`` is

    total[d] = sum(rate[i] * n[i] * posterior[i, d])

Projected gradient descent finds the sampling rates that bring these totals closest to their targets. Each step is one
aggregation over all documents. Rates are recomputed from each document's posterior and the step history, so they do
not need to be persisted between steps and only the totals are shuffled.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    col,
    explode,
    floor,
    lit,
    struct,
)

from halfstar.llm.bags import Bags, packed_content
from halfstar.llm.frames import (
    sample_labelled_docs,
    list_array,
    struct_array,
    make_text_udf,
    hash_uniform,
    with_struct_fields,
)
from halfstar.llm.linear import BagClassifier, softmax
from halfstar.llm.words import Words
from halfstar.operators.joins import broadcast_lookup_join
from halfstar.sources.scratch import materialize

_log = logging.getLogger(__name__)

MAX_LABELLED = 10_000
MAX_RATE = 4.0
MAX_STEPS = 100
# Relative convergence tolerance: stop once every total is within this fraction of its target, or all have plateaued.
TOLERANCE = 1e-3

_MEMBERSHIP_SCHEMA = "n_tokens: long, posteriors: array<double>"


@dataclass(frozen=True)
class DomainClassifier:
    """Predicts each text's posterior probabilities, in the order of ``domains``."""

    domains: tuple[str, ...]
    classifier: BagClassifier

    def memberships(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count as ``n_tokens`` and its domain ``posteriors``."""
        posteriors = softmax(self.classifier.logits(Bags.of_texts(texts)))
        offsets = np.arange(len(texts) + 1) * len(self.domains)
        return struct_array(
            n_tokens=Words.of(texts).counts,
            posteriors=list_array(offsets, posteriors.ravel()),
        )


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_labelled: int = MAX_LABELLED,
) -> DomainClassifier:
    """Fit a domain classifier on a uniform sample of at most ``max_labelled`` labelled documents.

    ``labels`` maps ``doc_id`` to ``domain``. Labels outside ``domains`` are ignored, and an id with several labels
    takes the one listed first in ``domains``. If there are no labels, all domains are equally likely.
    """
    encoded = labels.select(
        "doc_id", (array_position(lit(list(domains)), col("domain")) - 1).alias("label")
    )
    sample = sample_labelled_docs(docs, encoded.filter(col("label") >= 0), max_labelled)
    texts = broadcast_lookup_join(
        docs.select("doc_id", "text"), "doc_id", sample, how="inner"
    )
    bags = texts.withColumn("bag", make_text_udf(packed_content, "binary")("text"))
    examples = (
        bags.groupBy("doc_id", "label")
        .agg(F.min("bag").alias("bag"))
        .toArrow()
        .sort_by("doc_id")
    )
    classifier = BagClassifier.fit(
        Bags.unpack(examples["bag"]), examples["label"].to_numpy(), len(domains)
    )
    return DomainClassifier(tuple(domains), classifier)


@dataclass(frozen=True)
class RateTrajectory:
    """Step history that defines all sampling rates: begin at ``start`` and apply ``steps``, clipping to [0, ``max_rate``].

    Each step holds a momentum and, per domain, the rate update for a document with posterior 1 in that domain.
    """

    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Replay the steps to compute the current sampling rate for each row of posteriors."""
        prev_rates = rates = np.full(len(posteriors), self.start)
        for momentum, updates in self.steps:
            unclipped = rates + momentum * (rates - prev_rates) + posteriors @ updates
            prev_rates = rates
            rates = np.clip(unclipped, 0.0, self.max_rate)
        return rates

    def totals(self, memberships: DataFrame, n_domains: int) -> np.ndarray:
        """Return the expected token count per domain across all documents at their current sampling rates."""

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(n_domains)
            for batch in batches:
                posteriors = _to_matrix(batch["posteriors"], n_domains)
                totals += (
                    self.rates(posteriors) * batch["n_tokens"].to_numpy() @ posteriors
                )
            yield pa.record_batch({"domain": np.arange(n_domains), "tokens": totals})

        sums = (
            memberships.mapInArrow(sum_partition, "domain long, tokens double")
            .groupBy("domain")
            .sum("tokens")
        )
        totals = dict(sums.collect())
        return np.array([totals.get(domain, 0.0) for domain in range(n_domains)])


def fit_rates(
    memberships: DataFrame,
    weights: Sequence[float],
    total_tokens: float | None = None,
    max_rate: float = MAX_RATE,
) -> RateTrajectory:
    """Fit sampling rates to the target domain weights, given a materialized table of ``n_tokens`` and ``posteriors``.

    Each domain's squared error is divided by its available tokens, and each document's gradient by its token count.
    This bounds the curvature by 1, so a step size of 1 is safe. Steps use Nesterov momentum, which restarts whenever
    the error increases. Infeasible targets are approached as closely as the rate bounds allow.
    """
    proportions = np.array(weights, float)
    if not (proportions.min(initial=0) >= 0 and proportions.sum() > 0 and max_rate > 0):
        raise ValueError(
            "weights must not be negative or all zero, and max_rate must be positive"
        )
    proportions /= proportions.sum()
    token_sum_exprs = (
        F.sum(col("n_tokens") * col("posteriors")[domain])
        for domain in range(len(proportions))
    )
    available_tokens = np.array(
        [tokens or 0.0 for tokens in memberships.agg(*token_sum_exprs).first()]
    )
    if total_tokens is None:
        total_tokens = available_tokens[proportions.argmax()] / proportions.max()
    targets = proportions * total_tokens
    scale = np.maximum(available_tokens, 1.0)

    trajectory = RateTrajectory(
        min(total_tokens / max(available_tokens.sum(), 1.0), max_rate), max_rate
    )
    prev_totals = totals = trajectory.start * available_tokens
    abs_tolerance = TOLERANCE * np.maximum(targets, TOLERANCE * total_tokens)
    steps_since_restart = 0
    while (
        len(trajectory.steps) < MAX_STEPS
        and (np.abs(totals - targets) > abs_tolerance).any()
    ):
        momentum = steps_since_restart / (steps_since_restart + 3)
        updates = (targets - totals - momentum * (totals - prev_totals)) / scale
        trajectory = replace(trajectory, steps=(*trajectory.steps, (momentum, updates)))
        prev_totals = totals
        totals = trajectory.totals(memberships, len(proportions))
        if (
            steps_since_restart
            and (np.abs(totals - prev_totals) <= abs_tolerance / 10).all()
        ):
            break
        improved = ((totals - targets) ** 2 / scale).sum() <= (
            (prev_totals - targets) ** 2 / scale
        ).sum()
        steps_since_restart = steps_since_restart + 1 if improved else 0
    _log.info(
        "after %d steps the domains expect %s tokens for targets of %s",
        len(trajectory.steps),
        totals,
        targets,
    )
    return trajectory


def compute_mixing_rates(
    docs: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = MAX_RATE,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_tokens``, ``posteriors`` (in the order of ``weights``), sampling ``rate`` and sampled ``copies`` columns.

    Every row contributes its full text, including duplicates. A null or empty text has no tokens and gets rate 0.
    ``copies`` is the rate, stochastically rounded with a seeded hash of id and text, so rows with the same id and text
    get the same number of copies. Empty input returns no rows.

    Args:
        labels: ``domain`` labels for a subset of ``doc_id`` values; see :func:`fit_domain_classifier`.
        weights: Each domain's target proportion of the tokens in the mix.
        total_tokens: Token budget for the mix. Defaults to the size at which the highest-weighted domain is used once.
        max_rate: Maximum sampling rate per document.
    """
    classifier = fit_domain_classifier(docs, labels, list(weights))
    membership = make_text_udf(classifier.memberships, f"struct<{_MEMBERSHIP_SCHEMA}>")(
        "text"
    )
    memberships = materialize(
        docs.select(membership.alias("membership")).select("membership.*")
    )
    trajectory = fit_rates(memberships, list(weights.values()), total_tokens, max_rate)

    # Reclassifying the texts is far cheaper than shuffling them to join with the materialized posteriors.
    def compute_rates(texts: pa.Array) -> pa.Array:
        n_tokens, posteriors = classifier.memberships(texts).flatten()
        rates = trajectory.rates(_to_matrix(posteriors, len(classifier.domains))) * (
            n_tokens.to_numpy() > 0
        )
        return struct_array(n_tokens=n_tokens, posteriors=posteriors, rate=rates)

    with_rates = with_struct_fields(
        docs,
        make_text_udf(compute_rates, f"struct<{_MEMBERSHIP_SCHEMA}, rate: double>")(
            "text"
        ),
    )
    rounding_noise = hash_uniform(lit("copies"), lit(seed), "doc_id", "text")
    return with_rates.withColumn(
        "copies", floor(col("rate") + rounding_noise).cast("int")
    )


def mix_corpus(
    docs: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = MAX_RATE,
    seed: int = 0,
) -> DataFrame:
    """Resample the corpus, emitting each row ``copies`` times per :func:`compute_mixing_rates` with the input schema."""
    rows = docs.select(struct("*").alias("record"), "doc_id", "text")
    with_copies = compute_mixing_rates(
        rows, labels, weights, total_tokens, max_rate, seed
    )
    return with_copies.select(
        "record", explode(array_repeat(lit(0), col("copies")))
    ).select("record.*")


def _to_matrix(lists: pa.Array, width: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(-1, width)
