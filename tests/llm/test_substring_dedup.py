"""Tests for anchor-based substring deduplication against a brute-force sliding-window comparison."""

import random
from collections import Counter

import pytest

from halfstar.llm import queries, queries_sql
from halfstar.llm.substring_dedup import remove_duplicate_substrings
from tests.comparison import assert_same_table
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    run_sql_on_documents,
    prose,
    split_words,
)


def brute_force_substring_dedup(rows, width):
    def enumerate_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    min_id_by_window, results = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, window in enumerate_windows(split_words(text)):
            min_id_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, window in enumerate_windows(words)
            if doc_id is not None and min_id_by_window[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return Counter(results)


def test_substring_dedup_query_matches_sql(spark, corpus_dir, documents):
    expected = run_sql_on_documents(queries_sql.REMOVED_REPEATS, documents.toArrow())
    assert_same_table(queries.substring_dedup(spark, corpus_dir).toArrow(), expected)


@pytest.mark.parametrize("width", [1, 8, 13])
def test_matches_brute_force_on_highly_repetitive_texts(docs_of, width):
    rng = random.Random(width)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(80)
    ]
    result = (
        remove_duplicate_substrings(docs_of(rows), width, bucket_bytes=3000)
        .drop("spans")
        .collect()
    )
    assert Counter(map(tuple, result)) == brute_force_substring_dedup(rows, width)


def test_reports_full_duplicate_span_at_every_alignment(docs_of):
    rows, expected = [], {}
    for case, (offset, length) in enumerate(
        (offset, length) for offset in range(8) for length in (12, 13, 60)
    ):
        passage = prose(case, length)
        rows.append((case, " ".join(prose(100 + case, offset) + passage)))
        rows.append(
            (
                100 + case,
                "\n".join(prose(200 + case, 3) + passage + prose(300 + case, case % 2)),
            )
        )
        expected |= {case: [], 100 + case: [(3, length)] if length >= 13 else []}
    result = remove_duplicate_substrings(docs_of(rows))
    assert {row.doc_id: row.spans for row in result.collect()} == expected
    final_plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert final_plan.count("ReusedExchange") == 2


def test_handles_edge_case_documents_and_empty_input(odd_docs):
    assert Counter(
        map(tuple, remove_duplicate_substrings(odd_docs).drop("spans").collect())
    ) == brute_force_substring_dedup(EDGE_CASE_DOCUMENTS, 13)
    assert remove_duplicate_substrings(odd_docs.limit(0)).collect() == []
