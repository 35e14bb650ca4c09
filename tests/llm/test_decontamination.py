"""Tests that decontamination detects exact and fuzzy benchmark matches without flagging clean documents."""

import random
from itertools import combinations

import pytest

from halfstar.llm import queries
from halfstar.llm.decontamination import find_leaks
from halfstar.llm.tables import read_table
from halfstar.session import create_local_dataframe
from tests.llm.samples import EDGE_CASE_DOCUMENTS, count_ids, prose, text


@pytest.fixture
def benchmark_of(spark):
    return lambda rows: create_local_dataframe(spark, rows, "item_id long, text string")


def test_flags_only_documents_containing_benchmark_items(spark, corpus_dir, documents):
    items = [
        row.text.casefold()
        for row in read_table(spark, corpus_dir, "benchmark").collect()
    ]
    casefolded_texts = {row.doc_id: row.text.casefold() for row in documents.collect()}
    expected = {
        doc_id: any(item in content for item in items)
        for doc_id, content in casefolded_texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in queries.decontamination(spark, corpus_dir).collect()
    } == expected


@pytest.mark.parametrize("block_bytes", [2000, 10**6])
def test_detects_items_regardless_of_length_position_and_case(
    docs_of, benchmark_of, block_bytes
):
    lengths = [5, 6, 12, 13, 30, 59, 228, 600]
    rows, expected = [], {}
    for length in lengths:
        for prefix_len, suffix_len in ((0, 0), (0, 9), (37, 0)):
            expected[len(rows)] = [(length, prefix_len, 1.0)]
            uppercase_item = ",  ".join(prose(length, length)).upper()
            rows.append(
                (
                    len(rows),
                    f"{text(1, prefix_len)} ({uppercase_item}) {text(2, suffix_len)}",
                )
            )
    benchmark = benchmark_of((length, text(length, length)) for length in lengths)
    result = find_leaks(docs_of(rows), benchmark, block_bytes=block_bytes)
    assert {row.doc_id: row.leaks for row in result.collect()} == expected


def test_matches_are_verified_by_exact_similarity(docs_of, benchmark_of):
    item = prose(1, 52)
    variants = {
        "one word changed": (item[:25] + ["changed"] + item[26:], 47 / 53),
        "cut off by the end of the text": (item[:42], 40 / 50),
        "the same words in another order": (item[::-1], None),
        "first half": (item[:26], None),
        "second half, in the next text": (item[26:], None),
    }
    docs = docs_of(
        enumerate(" ".join(words) for words, _ in variants.values())
    ).coalesce(1)
    result = find_leaks(docs, benchmark_of([(1, " ".join(item))])).collect()
    actual = [row.leaks[0].similarity if row.leaks else None for row in result]
    assert actual == [
        similarity and pytest.approx(similarity) for _, similarity in variants.values()
    ]


def test_detects_items_after_single_edit_or_truncation(docs_of, benchmark_of):
    lengths, rows = [23, 31, 40, 55, 73], []
    for length in lengths:
        item = prose(length, length)
        variants = [
            item[: length * 2 // 3],
            item[length // 3 :],
            item[length // 6 : -length // 6],
        ]
        for index in range(length):
            prefix, word, suffix = item[:index], item[index], item[index + 1 :]
            variants += [
                prefix + replacement + suffix
                for replacement in ([], ["changed"], [word, "added"])
            ]
        rows += [(length, " ".join(variant)) for variant in variants]
    result = find_leaks(
        docs_of(rows),
        benchmark_of((length, text(length, length)) for length in lengths),
    ).collect()
    assert [[leak.item_id for leak in row.leaks] for row in result] == [
        [doc_id] for doc_id, _ in rows
    ]


def test_embedded_and_standalone_excerpts_have_same_similarity(docs_of, benchmark_of):
    excerpt_sizes = {38: (19, 20, 25), 59: (30, 31, 39), 300: (150, 151, 200)}
    rows = []
    expected = {}
    for length, size in (
        (length, size) for length in excerpt_sizes for size in excerpt_sizes[length]
    ):
        item = prose(length, length)
        similarity = (size - 2) / (length - 2)
        for start in (0, 7, length - size):
            excerpt = item[start : start + size]
            for prefix, suffix in (
                ([], []),
                (prose(1, 200), prose(2, 200)),
                (prose(1, 3), excerpt),
            ):
                expected[len(rows)] = (
                    [(length, len(prefix), pytest.approx(similarity))]
                    if similarity >= 0.5
                    else []
                )
                rows.append((len(rows), " ".join(prefix + excerpt + suffix)))
    result = find_leaks(
        docs_of(rows),
        benchmark_of((length, text(length, length)) for length in excerpt_sizes),
    )
    assert {row.doc_id: row.leaks for row in result.collect()} == expected


def test_detects_embedded_excerpt_despite_edit_or_isolated_match(docs_of, benchmark_of):
    item = prose(3, 62)
    excerpts = [
        item[:20] + ["changed"] + item[21:40],
        item[:34] + prose(4, 20) + item[-3:],
    ]
    docs = docs_of(
        enumerate(" ".join(prose(1, 80) + words + prose(2, 80)) for words in excerpts)
    )
    result = find_leaks(docs, benchmark_of([(1, " ".join(item))]))
    expected = {
        0: [(1, 80, pytest.approx(35 / 63))],
        1: [(1, 80, pytest.approx(32 / 60))],
    }
    assert {row.doc_id: row.leaks for row in result.collect()} == expected


def test_recall_on_reworded_items_against_brute_force(docs_of, benchmark_of):
    def trigram_jaccard(item, words):
        left, right = (
            set(zip(tokens, tokens[1:], tokens[2:])) for tokens in (item, words)
        )
        return len(left & right) / len(left | right)

    rng = random.Random(0)
    items = {item_id: prose(item_id, 20 + item_id % 40) for item_id in range(300)}
    rows = []
    best_window_scores = {}
    best_span_scores = {}
    for item_id, item in items.items():
        edited_indices = rng.sample(range(len(item)), 3)
        reworded = [
            f"other{index}" if index in edited_indices else word
            for index, word in enumerate(item)
        ]
        words = prose(1000 + item_id, 60) + reworded + prose(2000 + item_id, 60)
        rows.append((item_id, " ".join(words)))
        best_window_scores[item_id] = max(
            trigram_jaccard(item, words[start : start + len(item)])
            for start in range(len(words))
        )
        best_span_scores[item_id] = max(
            trigram_jaccard(item, reworded[slice(*bounds)])
            for bounds in combinations(range(len(item) + 1), 2)
        )
    result = find_leaks(
        docs_of(rows),
        benchmark_of((item_id, " ".join(item)) for item_id, item in items.items()),
    )
    actual = {
        row.doc_id: row.leaks[0].similarity
        for row in result.filter("contaminated").collect()
    }
    assert all(
        0.5 <= score <= best_span_scores[item_id] for item_id, score in actual.items()
    )
    for reference_scores in (best_window_scores, best_span_scores):
        expected = {
            item_id for item_id, score in reference_scores.items() if score >= 0.5
        }
        assert len(actual.keys() & expected) >= 0.95 * len(expected) > 200


@pytest.mark.parametrize("block_bytes", [15_000, 10**6])
def test_shared_instruction_prefix_is_not_flagged(docs_of, benchmark_of, block_bytes):
    items = [
        (item_id, f"{text(0, 42)} {text(item_id, 10)}") for item_id in range(1, 101)
    ]
    result = find_leaks(
        docs_of([(1, text(0, 42)), (2, items[6][1])]),
        benchmark_of(items),
        block_bytes=block_bytes,
    )
    assert {row.doc_id: row.leaks for row in result.collect()} == {
        1: [],
        2: [(7, 0, 1.0)],
    }


@pytest.mark.parametrize("block_bytes", [300, 10**6])
def test_handles_edge_case_documents_and_items(odd_docs, benchmark_of, block_bytes):
    last_words = " ".join(prose(9, 150_000)[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "spam spam"),
        (None, text(8, 20)),
        (4, last_words),
        (4, last_words),
    ]
    result = (
        find_leaks(odd_docs, benchmark_of(items), block_bytes=block_bytes)
        .drop("text")
        .collect()
    )
    assert count_ids(result) == count_ids(EDGE_CASE_DOCUMENTS)
    leaks = {row.doc_id: row.leaks for row in result if row.contaminated}
    assert leaks == {None: [(None, 0, 1.0)], 2**63 - 1: [(4, 149_980, 1.0)] * 2}


def test_handles_empty_benchmark_and_empty_corpus(odd_docs, benchmark_of):
    assert find_leaks(odd_docs, benchmark_of([])).filter("contaminated").collect() == []
    assert (
        find_leaks(odd_docs.limit(0), benchmark_of([(1, text(8, 20))])).collect() == []
    )
