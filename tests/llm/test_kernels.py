"""Tests for the executor-side NumPy kernels against pure Python and dense reference implementations."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm.bags import Bags
from halfstar.llm.chain import PackedSequences
from halfstar.llm.dart_minhash import WeightedShingles, compute_signatures
from halfstar.llm.decontamination import HammingIndex, WindowHasher
from halfstar.llm.frames import MAX_SLICE_ROWS, slice_by_bytes
from halfstar.llm.linear import Softmax, softmax
from halfstar.llm.log_bilinear import (
    LogBilinear,
    NoiseContrastiveTrainer,
    NormalisedNetwork,
)
from halfstar.llm.words import Words
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    prose,
    shingle_weights,
    weighted_jaccard,
    split_words,
)

EDGE_CASE_TEXTS = [text for _, text in EDGE_CASE_DOCUMENTS]


@pytest.fixture
def generator():
    return np.random.default_rng(1)


def test_word_hashes_match_iff_words_are_equal():
    texts = [
        *EDGE_CASE_TEXTS,
        "a a\x00 12345678 123456789 12345678abcdefghABCDEFGH 12345678ABCDEFGHabcdefgh",
    ]
    words = Words.of(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_joins_selected_words_per_text():
    words = Words.of(pa.array(["a\tbé  c ", None, "d", "e\nf"]))
    assert words.joined(np.array([1, 1, 0, 0, 1, 1], bool)).to_pylist() == [
        "a bé",
        "",
        "",
        "e f",
    ]


def test_slices_cover_all_rows_and_respect_row_limit():
    texts = pa.array([None] * 10_000 + ["x" * 3_000_000, "y"])
    slices = slice_by_bytes(texts)
    assert [
        row for row_slice in slices for row in range(len(texts))[row_slice]
    ] == list(range(len(texts)))
    assert (
        max(row_slice.stop - row_slice.start for row_slice in slices) <= MAX_SLICE_ROWS
    )


def test_minhash_signatures_estimate_weighted_jaccard():
    words = prose(1, 120)
    variants = [
        words,
        words[:60],
        words[:20] * 6 + words[20:],
        words[:100] + prose(2, 3000),
        words[:6],
        prose(3, 50),
    ]
    texts = [" ".join(variant) for variant in variants]
    shingles = WeightedShingles.of(pa.array(texts), 5)
    expected = [
        weighted_jaccard(shingle_weights(texts[0]), shingle_weights(text))
        for text in texts
    ]
    assert shingles.similarity(
        WeightedShingles.of(pa.array(texts[:1] * len(texts)), 5)
    ) == pytest.approx(expected)
    signatures = compute_signatures(shingles, 4000)
    assert (signatures == signatures[0]).mean(axis=1) == pytest.approx(
        expected, abs=0.025
    )


def test_signatures_are_independent_of_batching():
    batched = compute_signatures(WeightedShingles.of(pa.array(EDGE_CASE_TEXTS), 5), 125)
    individual = [
        compute_signatures(WeightedShingles.of(pa.array([text], pa.string()), 5), 125)
        for text in EDGE_CASE_TEXTS
    ]
    assert (batched == np.vstack(individual)).all()


@pytest.mark.parametrize("size", [5, 41, 227])
def test_window_fingerprints_match_bitwise_majority(generator, size):
    hashes = generator.integers(2**64, size=2000, dtype=np.uint64)
    hashes[100:700] = 2**64 - 1
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    majority_bits = [
        2 * bits[start : start + size].sum(axis=0) > size
        for start in range(len(hashes) - size + 1)
    ]
    expected = np.packbits(np.array(majority_bits, bool)).view(np.uint64)
    assert np.array_equal(WindowHasher(hashes).fingerprints(size), expected)
    assert len(WindowHasher(hashes[:3]).fingerprints(size)) == 0


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_radius_search_matches_brute_force(generator, radius):
    fingerprints = generator.integers(2**64, size=300, dtype=np.uint64)
    flip_masks = [
        sum(1 << bit for bit in random.Random(n).sample(range(64), n % 13))
        for n in range(3000)
    ]
    queries = np.tile(fingerprints, 10) ^ np.array(flip_masks, np.uint64)
    actual = {
        pair
        for batch in HammingIndex(fingerprints, radius).within_radius(queries)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius))
    )


def test_forward_backward_matches_brute_force_marginals(generator):
    lengths = np.array([3, 0, 5, 1, 5])
    potentials = generator.random((lengths.sum(), 3))
    transitions = generator.random((3, 3))
    expected = np.zeros_like(potentials)
    expected_pairs = np.zeros_like(transitions)
    for indices in filter(len, np.split(np.arange(lengths.sum()), np.cumsum(lengths))):
        paths = np.array(list(product(range(3), repeat=len(indices))))
        weights = potentials[indices, paths].prod(axis=1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        for path, probability in zip(paths, weights / weights.sum()):
            expected[indices, path] += probability
            np.add.at(expected_pairs, (path[:-1], path[1:]), probability)

    pairs = np.zeros_like(transitions)
    np.testing.assert_allclose(
        PackedSequences(lengths).marginals(potentials, transitions, pairs), expected
    )
    np.testing.assert_allclose(pairs, expected_pairs)


@pytest.fixture
def network(generator):
    initial_model = LogBilinear.initial(generator.dirichlet(np.ones(6)), 4, seed=0)
    return initial_model.with_parameters(
        generator.normal(0, 0.5, len(initial_model.parameters))
    )


def test_probabilities_sum_to_one_in_every_context(network):
    trigrams = np.array(list(product(range(6), repeat=3))).T
    totals = (
        np.exp(NormalisedNetwork(network).log_probabilities(trigrams))
        .reshape(-1, 6)
        .sum(axis=1)
    )
    np.testing.assert_allclose(totals, 1, rtol=1e-5)


def test_contrastive_gradient_matches_finite_differences(network, generator):
    (prev2, prev1, symbols), noise = generator.integers(6, size=(3, 20)), np.array(
        [0, 0, 4]
    )

    def objective(parameters):
        contexts, targets, positions, biases = network.unpacked(parameters)
        logits = (
            (contexts[prev2] @ positions[0] + contexts[prev1] @ positions[1])
            @ targets.T
            + biases
            - np.log(len(noise))
        )
        return (
            -np.logaddexp(0, -logits[np.arange(20), symbols]).sum()
            - np.logaddexp(0, logits[:, noise]).sum()
        )

    perturbations = 1e-5 * np.eye(len(network.parameters))
    numerical_gradient = [
        (objective(network.parameters + step) - objective(network.parameters - step))
        / 2e-5
        for step in perturbations
    ]
    np.testing.assert_allclose(
        network.contrastive_gradient(np.stack([prev2, prev1, symbols]), noise),
        numerical_gradient,
        atol=1e-4,
    )


def test_contrastive_training_learns_second_order_dependency(generator):
    prev2, prev1 = generator.integers(8, size=(2, 40_000))
    trigrams = np.stack([prev2, prev1, (prev2 + 3) % 8])
    trainer = NoiseContrastiveTrainer(
        LogBilinear.initial(np.full(8, 1 / 8), 16, seed=0), 128, 0.1, seed=0
    )
    trainer.train(trigrams)
    assert (
        np.exp(NormalisedNetwork(trainer.network).log_probabilities(trigrams)).min()
        > 0.9
    )


def test_logistic_regression_recovers_true_probabilities(generator):
    inputs = generator.normal(5, [1, 10, 0], (100_000, 3))
    true_probabilities = softmax(
        (inputs - 5) @ np.array([[1, 0, -1], [0, 0.2, 0], [0, 0, 0]])
    )
    labels = (
        generator.random((len(inputs), 1)) > true_probabilities.cumsum(axis=1)
    ).sum(axis=1)
    assert (
        np.abs(
            softmax(Softmax.fit(inputs, labels, 3).logits(inputs)) - true_probabilities
        ).max()
        < 0.03
    )


def test_packed_bags_round_trip_with_unit_norm():
    bags = Bags.of_texts(pa.array(EDGE_CASE_TEXTS))
    rows, features, values = Bags.unpack(bags.pack()).cells()
    assert np.array_equal(features, bags.entries["feature"])
    expected = [float(bool(split_words(text))) for text in EDGE_CASE_TEXTS]
    assert np.bincount(rows, values**2) == pytest.approx(expected, abs=0.002)
