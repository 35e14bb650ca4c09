"""A quality classifier learned by co-training (Blum and Mitchell 1998) from a few labels and a whole corpus.

One classifier sees the words of a text. Another sees only the page's metadata: its source, its language and the shape
of its lines. In each exchange both score all unlabelled documents, and each hands its surest ones to the other as new
examples. Labels that neither has seen then calibrate the two and decide how much each is trusted.

Both views are computed once and stored. No document is shuffled, and only bounded samples reach the fitting code.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log2,
    octet_length,
    replace,
    split,
    struct,
    xxhash64,
)

from halfstar.llm.bags import Bags, packed_content
from halfstar.llm.frames import (
    sample_labelled_docs,
    struct_array,
    make_text_udf,
    with_struct_fields,
)
from halfstar.llm.linear import BagClassifier, Softmax, softmax
from halfstar.operators.joins import broadcast_lookup_join
from halfstar.operators.reshape import union_all
from halfstar.session import materialize_small_table
from halfstar.sources.scratch import materialize

MAX_LABELLED = 10_000
CO_TRAINING_ROUNDS = 3
# What a view hands over in one exchange: at most so many documents per label seen, and only if it is this sure.
PSEUDO_LABEL_FRACTION = 0.1
MIN_CONFIDENCE = 0.9
CALIBRATION_MODULUS = 4
METADATA_COLUMNS = ("source", "lang")

_VIEW_DECODERS = {"content": Bags.unpack, "metadata": Bags.of_hash_lists}
_SCORES_SCHEMA = "struct<content_score: double, metadata_score: double, score: double, kept: boolean>"


@dataclass(frozen=True)
class QualityModel:
    """Per view a classifier, its calibration and how many ``pseudo_labels`` it was given; and the views' ``blend``."""

    classifiers: Mapping[str, BagClassifier]
    calibrations: Mapping[str, Softmax]
    blend: Softmax
    pseudo_labels: Mapping[str, int]

    def scores(self, content: pa.Array, metadata: pa.Array) -> pa.Array:
        """The probability of good quality by each view and by both, and whether it is at least a half."""
        calibrated = [
            self.calibrations[view].logits(
                _log_odds(self.classifiers[view].logits(_VIEW_DECODERS[view](features)))
            )
            for view, features in zip(_VIEW_DECODERS, (content, metadata))
        ]
        score = softmax(
            self.blend.logits(np.hstack([_log_odds(logits) for logits in calibrated]))
        )[:, 1]
        by_view = {
            f"{view}_score": softmax(logits)[:, 1]
            for view, logits in zip(_VIEW_DECODERS, calibrated)
        }
        return struct_array(**by_view, score=score, kept=score >= 0.5)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    metadata: Sequence[str] = METADATA_COLUMNS,
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """Per input row ``doc_id``, the probability ``score`` that its ``label`` is 1, that of each view, and ``kept``.

    A null text is empty, and a null in a ``metadata`` column is a value like any other. Whole texts are read. Repeated
    rows get equal scores; rows without an id are scored but not learned from. Other columns are ignored. Without any
    labels every score is 0.5, which is kept. An empty table gives no rows.

    Args:
        labels: ``doc_id`` and ``label``, 0 or 1. Other values are ignored; of several for one id, the lowest holds.
        max_labelled: The bound on the uniform sample of labelled documents that is fitted on.
    """
    views = build_document_views(docs, metadata)
    model = co_train(
        views, labels.select("doc_id", col(label).alias("label")), max_labelled
    )
    return with_struct_fields(
        views, make_text_udf(model.scores, _SCORES_SCHEMA)(*_VIEW_DECODERS)
    ).drop(*_VIEW_DECODERS)


def build_document_views(
    docs: DataFrame, metadata: Sequence[str] = METADATA_COLUMNS
) -> DataFrame:
    """A stored table of each ``doc_id`` with its two views, ``content`` and ``metadata``."""
    content = make_text_udf(packed_content, "binary")("text")
    facts = [col(name).cast("string") for name in metadata] + _layout_features(
        coalesce("text", lit(""))
    )
    hashed = array(*(xxhash64(lit(number), fact) for number, fact in enumerate(facts)))
    return materialize(
        docs.select(
            col("doc_id").cast("long"),
            content.alias("content"),
            hashed.alias("metadata"),
        )
    )


def co_train(
    views: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    exchanges: int = CO_TRAINING_ROUNDS,
) -> QualityModel:
    """Fit on :func:`document_views` and a table of ``doc_id`` and ``label``."""
    known = labels.filter(col("label").isin(0, 1))
    labelled = _collect_views(views, sample_labelled_docs(views, known, max_labelled))
    set_aside = np.arange(len(labelled)) % CALIBRATION_MODULUS == 0
    examples = {
        view: labelled.filter(~set_aside).select(["doc_id", "label", view])
        for view in _VIEW_DECODERS
    }

    good = labelled["label"].to_numpy()
    quotas = (
        np.ceil(PSEUDO_LABEL_FRACTION * np.bincount(good, minlength=2))
        .astype(int)
        .tolist()
    )
    classifiers = _fit_view_classifiers(examples)
    for _ in range(exchanges if all(quotas) else 0):
        taught = _collect_views(
            views, _select_most_confident(views, known, examples, classifiers, quotas)
        )
        for view in _VIEW_DECODERS:
            by_the_other = taught.filter(pc.not_equal(taught["teacher"], view))
            added = by_the_other.select(examples[view].column_names).cast(
                examples[view].schema
            )
            examples[view] = pa.concat_tables([examples[view], added])
        classifiers = _fit_view_classifiers(examples)

    unseen = labelled.filter(set_aside)
    calibrations = {}
    calibrated = []
    for view, classifier in classifiers.items():
        log_odds = _log_odds(classifier.logits(_VIEW_DECODERS[view](unseen[view])))
        calibrations[view] = Softmax.fit(log_odds, good[set_aside], 2)
        calibrated.append(_log_odds(calibrations[view].logits(log_odds)))
    pseudo_labels = {
        view: len(examples[view]) - np.count_nonzero(~set_aside)
        for view in _VIEW_DECODERS
    }
    blend = Softmax.fit(np.hstack(calibrated), good[set_aside], 2)
    return QualityModel(classifiers, calibrations, blend, pseudo_labels)


def _layout_features(text: Column) -> list[Column]:
    """Coarse classes of a page's size, its lines, its spacing, and the marks that make lists, tables and banners."""

    def occurrences(mark: str) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(mark)))

    size = octet_length(text) + 1
    lines = split(text, "\n")
    ratios = [size, size / F.size(lines), F.size(lines) / F.size(array_distinct(lines))]
    ratios += [1 + 100 * occurrences(mark) / size for mark in " .,!|*#"]
    return [floor(2 * log2(ratio)) for ratio in ratios]


def _log_odds(logits: np.ndarray) -> np.ndarray:
    return logits[:, 1:] - logits[:, :1]


def _fit_view_classifiers(examples: Mapping[str, pa.Table]) -> dict[str, BagClassifier]:
    return {
        view: BagClassifier.fit(
            _VIEW_DECODERS[view](rows[view]), rows["label"].to_numpy(), 2
        )
        for view, rows in examples.items()
    }


def _predict_view_log_odds(
    classifiers: Mapping[str, BagClassifier], *features: pa.Array
) -> pa.Array:
    logits = {
        view: classifiers[view].logits(_VIEW_DECODERS[view](values))
        for view, values in zip(_VIEW_DECODERS, features)
    }
    return struct_array(
        **{view: _log_odds(values)[:, 0] for view, values in logits.items()}
    )


def _select_most_confident(
    views: DataFrame,
    known: DataFrame,
    examples: Mapping[str, pa.Table],
    classifiers: Mapping[str, BagClassifier],
    quotas: Sequence[int],
) -> DataFrame:
    """For each ``teacher`` view and each ``label``, the quota of documents not yet used of which it is surest."""
    used = pa.concat_tables(rows.select(["doc_id"]) for rows in examples.values())
    fresh = views.join(
        broadcast(views.sparkSession.createDataFrame(used)), "doc_id", "left_anti"
    )
    opinions = make_text_udf(
        partial(_predict_view_log_odds, classifiers),
        "struct<content: double, metadata: double>",
    )(*_VIEW_DECODERS)
    scored = fresh.filter(col("doc_id").isNotNull()).select(
        "doc_id", opinions.alias("opinions")
    )
    unlabelled = materialize(
        scored.select("doc_id", "opinions.*").join(known, "doc_id", "left_anti")
    )

    def best(teacher: str, label: int) -> DataFrame:
        sureness = col(teacher) * (1 if label else -1)
        sure = unlabelled.filter(
            sureness >= math.log(MIN_CONFIDENCE / (1 - MIN_CONFIDENCE))
        )
        chosen = sure.orderBy(sureness.desc(), "doc_id").limit(quotas[label])
        return chosen.select(
            "doc_id",
            lit(teacher).alias("teacher"),
            lit(label).cast("long").alias("label"),
        )

    return materialize_small_table(
        union_all(best(view, label) for view in _VIEW_DECODERS for label in (0, 1))
    )


def _collect_views(views: DataFrame, wanted: DataFrame) -> pa.Table:
    """Add the views to a bounded table of ``doc_id``. An id that several rows have is given one of them."""
    found = broadcast_lookup_join(views, "doc_id", wanted, how="inner")
    once = found.groupBy(*wanted.columns).agg(
        F.min(struct(*_VIEW_DECODERS)).alias("views")
    )
    ordered = once.select(
        *wanted.columns, "views.*", F.hash(*wanted.columns).alias("order")
    ).toArrow()
    return ordered.sort_by([("order", "ascending"), ("doc_id", "ascending")])
