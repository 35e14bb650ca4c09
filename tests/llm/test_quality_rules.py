"""Tests for text metrics against reference SQL and for quality rules on synthetic low-quality documents."""

from collections import Counter

import pyarrow.parquet as pq

from halfstar.llm import queries, queries_sql
from halfstar.llm.quality_rules import Rule, apply_rules
from tests.comparison import assert_same_table
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    run_sql_on_documents,
    prose,
    split_words,
)

VALID_DOCUMENT_WORDS = [
    word for pair in zip(prose(1, 60), ["the", "of", "and"] * 20) for word in pair
]


def test_text_metrics_match_sql(spark, corpus_dir, docs_of, tmp_path):
    repetition_cases = [
        "a",
        "a a",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b a b a",
        "x\n\nx\n \n \nx\r\nx",
        "ab c d a bc d",
    ]
    corpus_texts = pq.read_table(f"{corpus_dir}/documents.parquet")["text"].to_pylist()
    docs = docs_of(
        enumerate(
            [
                *repetition_cases,
                *(text for _, text in EDGE_CASE_DOCUMENTS),
                *corpus_texts,
            ]
        )
    ).toArrow()
    pq.write_table(docs, tmp_path / "documents.parquet")
    result = queries.quality_rules(spark, str(tmp_path)).toArrow()
    assert_same_table(
        result.drop_columns(["kept", "reasons"]),
        run_sql_on_documents(queries_sql.TEXT_MEASURES, docs),
    )
    assert not any(row["kept"] and row["base_failed"] for row in result.to_pylist())


def test_each_low_quality_document_fails_expected_rule(docs_of):
    text_by_rule = {
        None: " ".join(VALID_DOCUMENT_WORDS),
        "too_short": " ".join(VALID_DOCUMENT_WORDS[:49]),
        "repeated_words": " ".join(VALID_DOCUMENT_WORDS * 2),
        "word_length": " ".join(
            word * 9 if len(word) > 3 else word for word in VALID_DOCUMENT_WORDS
        ),
        "symbols": " ".join(
            f"#{word}" if len(word) > 3 else word for word in VALID_DOCUMENT_WORDS
        ),
        "shouting": " ".join(VALID_DOCUMENT_WORDS).upper(),
        "few_stop_words": " ".join(f"{word}x" for word in prose(2, 100)),
        "repeated_lines": " ".join(VALID_DOCUMENT_WORDS) + "\nclick" * 9,
        "short_lines": "\n".join(f"{word} the" for word in prose(3, 60)),
    }
    result = (
        apply_rules(docs_of(enumerate(text_by_rule.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.failed_rules, row.kept) for row in result] == [
        ([rule] if rule else [], not rule) for rule in text_by_rule
    ]


def test_ratio_bounds_are_inclusive(docs_of):
    rules = [Rule("tenth", "n_symbols", "n_words", least=0.1, most=0.1)]
    docs = docs_of([(n, "### " + "w " * (n - 1)) for n in (29, 30, 31)])
    assert [
        row.doc_id for row in apply_rules(docs, rules).filter("kept").collect()
    ] == [30]


def test_edge_cases_preserve_columns_and_plan_has_no_python_udf_or_shuffle(odd_docs):
    result = apply_rules(odd_docs)
    expected = Counter(
        (doc_id, len(split_words(text)), "_words")
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert (
        Counter(map(tuple, result.select("doc_id", "n_words", "_words").collect()))
        == expected
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert apply_rules(odd_docs.limit(0)).count() == 0
