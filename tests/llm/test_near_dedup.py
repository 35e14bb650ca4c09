"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from halfstar.llm import near_dedup, queries
from halfstar.llm.components import connected_components
from halfstar.llm.frames import list_array
from halfstar.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from halfstar.session import create_local_dataframe
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    count_ids,
    prose,
    shingle_weights,
    weighted_jaccard,
)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_near_dedup(rows):
    weights = {doc_id: shingle_weights(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(weights, 2)
        if weighted_jaccard(weights[a], weights[b]) >= 0.8
    ]
    return sorted(
        (doc_id, root, doc_id != root)
        for doc_id, root in find_connected_components(weights, edges).items()
    )


def test_near_dedup_query_matches_brute_force(spark, corpus_dir, documents):
    expected = brute_force_near_dedup(documents.select("doc_id", "text").collect())
    assert sorted(queries.near_dedup(spark, corpus_dir).collect()) == expected


@pytest.mark.parametrize("one_bucket", [False, True])
def test_matches_brute_force_on_chains_dense_clusters_and_shared_passages(
    docs_of, one_bucket
):
    class SingleBucketConfig(SimilarityConfig):
        def band_keys(self, texts):
            return list_array(np.arange(len(texts) + 1), np.zeros(len(texts), np.int64))

    rng = random.Random(1)
    chain = prose(1, 400)
    original = prose(2, 150)
    passage = prose(3, 100)
    texts = [chain[start : start + 100] for start in range(0, 300, 6)]
    for variant in range(80):
        edit_positions = rng.sample(range(150), rng.randint(1, 4))
        texts.append(
            [
                f"edit{variant % 3}" if pos in edit_positions else word
                for pos, word in enumerate(original)
            ]
        )
    texts += [
        passage + prose(10 + suffix_length, suffix_length)
        for suffix_length in range(8, 70)
    ]
    texts += [prose(4, 104), prose(4, 84), prose(5, 104), prose(5, 83)]
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    groups = group_near_duplicates(
        docs_of(rows), SingleBucketConfig() if one_bucket else SimilarityConfig()
    )
    assert sorted(groups.collect()) == brute_force_near_dedup(rows)


def test_cluster_with_multiple_centres_is_merged_before_pairwise_comparison(
    docs_of, monkeypatch
):
    # Synthetic data: edited variants of one text, each with a near duplicate that differs only in the last word.
    rng, original, texts = random.Random(3), prose(6, 300), []
    for variant in range(120):
        edit_positions = rng.sample(range(300), rng.choice([2, 4, 4, 4]))
        words = [
            f"edit{variant}" if pos in edit_positions else word
            for pos, word in enumerate(original)
        ]
        texts += [words, [*words[:-1], f"end{variant}"]]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    original_remaining_pairs = near_dedup._remaining_pairs
    pair_counts = []

    def spy_on_remaining_pairs(prefixes):
        pair_counts.append(original_remaining_pairs(prefixes).count())
        return original_remaining_pairs(prefixes)

    monkeypatch.setattr(near_dedup, "_remaining_pairs", spy_on_remaining_pairs)
    assert sorted(
        group_near_duplicates(docs_of(rows)).collect()
    ) == brute_force_near_dedup(rows)
    assert sum(pair_counts) < len(rows)


def test_assigns_group_to_every_edge_case_document(odd_docs):
    groups = group_near_duplicates(odd_docs).collect()
    assert count_ids(groups) == count_ids(EDGE_CASE_DOCUMENTS)
    duplicates = Counter(row[:2] for row in groups if row.is_duplicate)
    assert duplicates == Counter([(2, 1), (3, 1), (None, 1), (7, 5), (None, 5)])


def test_keeps_one_row_per_group_and_preserves_schema(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert count_ids(deduplicated_df.collect()) == Counter(
        [1, 4, 5, 6, 6, None, -(2**63), 2**63 - 1, 8, 9]
    )
    assert drop_near_duplicates(odd_docs.limit(0)).collect() == []


@pytest.mark.parametrize("links_per_task", [40, 1000])
def test_connected_components_on_shuffled_path_and_random_graph(
    spark, setting, links_per_task
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    rng = random.Random(2)
    edges = list(pairwise(rng.sample(range(60), 60)))
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(200)]
    expected = {
        node: root
        for node, root in find_connected_components(range(400), edges).items()
        if node != root
    }
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a long, b long"), links_per_task
    )
    assert sorted(components_df.collect()) == sorted(expected.items())
