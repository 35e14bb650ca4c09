"""Tests for language identification on held-out documents and word-level tagging of code-switched text."""

import re

import pytest
from pyspark.sql.functions import lit

from halfstar.llm import queries
from halfstar.llm.language_id import UNDETERMINED, fit_language_tagger
from tests.llm.samples import EDGE_CASE_DOCUMENTS, count_ids


@pytest.fixture(scope="module")
def tagger(documents):
    return fit_language_tagger(documents.filter("doc_id >= 200"))


def test_predicts_language_of_held_out_documents(spark, corpus_dir, documents):
    rows = (
        queries.language_id(spark, corpus_dir)
        .filter("held_out")
        .join(documents, "doc_id")
        .collect()
    )
    assert sum(row.lang_pred == row.lang for row in rows) / len(rows) > 0.98
    assert all(0 <= row.score <= 1 for row in rows)


def test_segments_code_switched_text_into_language_spans(tagger, documents, docs_of):
    passages = {}
    for row in documents.filter("doc_id < 200").collect():
        words = re.findall(r"[^\W\d_]+", row.text)[40:70]
        if len(set(words)) > 20:
            passages.setdefault(row.lang, " ".join(words))
    (row,) = tagger.identify(docs_of([(1, ". ".join(passages.values()))])).collect()
    assert [span.lang for span in row.spans] == list(passages)
    assert [span.first_word for span in row.spans] == pytest.approx(
        range(0, 30 * len(passages), 30), abs=2
    )
    assert row.score == pytest.approx(1 / len(passages), abs=0.05)
    assert tagger.transitions.argmax(axis=1).tolist() == list(range(len(passages)))


def test_edge_case_documents_without_letters_are_undetermined(tagger, odd_docs):
    rows = tagger.identify(odd_docs).collect()
    assert count_ids(rows) == count_ids(EDGE_CASE_DOCUMENTS)
    for row in rows:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in tagger.languages,
            0 < row.score <= 1,
            bool(row.spans),
        ) == (has_letters,) * 3
    assert tagger.identify(odd_docs.limit(0)).collect() == []


@pytest.mark.parametrize(
    "lang, expected", [(None, (UNDETERMINED, 0.0)), ("xx", ("xx", 1.0))]
)
def test_fits_with_zero_or_one_training_language(odd_docs, docs_of, lang, expected):
    fitted_tagger = fit_language_tagger(
        odd_docs.withColumn("lang", lit(lang).cast("string"))
    )
    assert fitted_tagger.identify(docs_of([(1, "some words")])).select(
        "lang_pred", "score"
    ).collect() == [expected]
