"""Tests for the co-trained quality classifier, evaluated on held-out labels."""

from collections import Counter

import pytest

from halfstar.llm.quality_classifier import (
    co_train,
    build_document_views,
    score_quality,
)
from halfstar.llm.tables import read_table
from halfstar.session import create_local_dataframe
from tests.llm.samples import EDGE_CASE_DOCUMENTS, count_ids

LABEL_SCHEMA = "doc_id long, quality int"


def test_held_out_labels_are_predicted_with_calibrated_scores(
    spark, corpus_dir, documents
):
    labels = read_table(spark, corpus_dir, "labels")
    scored = score_quality(documents, labels.where("doc_id % 3 > 0"))
    held_out = (
        scored.join(labels.where("doc_id % 3 = 0"), "doc_id").toArrow().to_pandas()
    )
    assert (held_out.kept == held_out.quality).mean() > 0.96
    for column in ("score", "content_score", "metadata_score"):
        assert ((held_out[column] - held_out.quality) ** 2).mean() < 0.05


def test_co_training_propagates_pseudo_labels_between_views(spark):
    """Only "spam" from "farm" is labelled low quality. Other cases must be inferred from shared words or sources."""
    examples = [("fine", "press", 1), ("spam", "farm", 0)] * 100
    examples += [
        ("scam", "farm", None),
        ("spam", "mill", None),
        ("good", "press", None),
        ("fine", "books", None),
    ] * 12
    examples += [("scam", "mill", None), ("good", "books", None)]
    rows = [
        (doc_id, f"{word} {word} {word}", source, label)
        for doc_id, (word, source, label) in enumerate(examples)
    ]
    docs = create_local_dataframe(
        spark, rows, "doc_id long, text string, source string, label int"
    )
    views = build_document_views(docs, ["source"])
    unseen = views.where(f"doc_id >= {len(rows) - 2}").toArrow().sort_by("doc_id")

    model = co_train(views, docs)
    negative, positive = model.scores(unseen["content"], unseen["metadata"]).to_pylist()
    assert all(
        negative[column] < 0.2 and positive[column] > 0.8
        for column in ("score", "content_score", "metadata_score")
    )
    assert min(model.pseudo_labels.values()) > 0
    negative, positive = (
        co_train(views, docs, exchanges=0)
        .scores(unseen["content"], unseen["metadata"])
        .to_pylist()
    )
    assert negative["metadata_score"] == positive["metadata_score"]


@pytest.mark.parametrize(
    "labels",
    [[], [(5, 1), (6, 1), (6, 0), (9, 0), (1, None), (None, 1), (4, 7), (999, 0)]],
)
def test_handles_edge_case_documents_and_labels(spark, odd_docs, labels):
    scored = score_quality(
        odd_docs, create_local_dataframe(spark, labels, LABEL_SCHEMA)
    ).collect()
    assert count_ids(scored) == count_ids(EDGE_CASE_DOCUMENTS)
    assert all(0 < row.score < 1 if labels else row.score == 0.5 for row in scored)
    assert list(Counter(row for row in scored if row.doc_id == 5).values()) == [2]


def test_empty_input_returns_no_rows(spark, odd_docs):
    assert (
        score_quality(
            odd_docs.limit(0),
            create_local_dataframe(spark, [(1, 1), (2, 0)], LABEL_SCHEMA),
        ).collect()
        == []
    )
