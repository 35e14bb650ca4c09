"""Tests for language model counts against reference SQL and for scores on held-out text."""

import math
from collections import Counter

import pytest

from halfstar.llm import queries, queries_sql
from halfstar.llm.language_model import fit_language_model
from tests.comparison import assert_same_table
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    run_sql_on_documents,
    prose,
    text,
    split_words,
)


def test_counts_match_sql_and_model_beats_unigram_baseline(
    spark, corpus_dir, documents
):
    scored = queries.language_model_scores(spark, corpus_dir).toArrow()
    assert_same_table(
        scored.drop_columns("score"),
        run_sql_on_documents(queries_sql.UNIGRAM_SCORES, documents.toArrow()),
    )
    held_out = scored.to_pandas().query("held_out").sum()
    assert (held_out.score - held_out.base_score) / held_out.n_tokens > 0.1


def test_word_order_affects_score_and_unseen_text_scores_lowest(docs_of):
    model = fit_language_model(
        docs_of((doc_id, text(doc_id % 5, 30)) for doc_id in range(2000))
    )
    texts = [text(1, 30), " ".join(reversed(prose(1, 30))), text(99, 30)]
    original_row, reversed_row, unseen_row = sorted(
        model.score(docs_of(enumerate(texts))).collect()
    )
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert (
        0
        > original_row.score
        > original_row.base_score / 2
        > reversed_row.score
        > unseen_row.score
    )


def test_counts_and_scores_edge_case_documents(odd_docs):
    model = fit_language_model(odd_docs)
    token_counts = [
        (doc_id, len(split_words(content)) + 1)
        for doc_id, content in EDGE_CASE_DOCUMENTS
    ]
    assert model.train_tokens == sum(count for _, count in token_counts)
    scored = model.score(odd_docs).collect()
    assert Counter(row[:2] for row in scored) == Counter(token_counts)
    assert all(
        row.n_known == row.n_tokens and -math.inf < row.score < 0 for row in scored
    )
    assert model.score(odd_docs.limit(0)).collect() == []


def test_model_fitted_on_empty_corpus_returns_finite_score(docs_of):
    (row,) = (
        fit_language_model(docs_of([])).score(docs_of([(1, "two words")])).collect()
    )
    assert row[:4] == (1, 3, 0, pytest.approx(0)) and -math.inf < row.score < 0
