"""Word-level language identification with a linear-chain conditional random field (CRF; Lafferty et al. 2001).

Each word's features are its prefixes, suffixes, byte trigrams and lexicon entry. Learned transition weights encourage
adjacent words to share a label, which segments code-switched text into spans. A document's predicted language is the
one with the highest expected fraction of its words.

Only document-level labels are available, so training splices runs of words from labelled documents into synthetic
sequences with known language boundaries. The model has a fixed size, and inference requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, substring

from halfstar.llm.arrays import (
    combine,
    distinct,
    group_sums,
    lookup_indices,
    concat_ranges,
    lengths_to_row_indices,
    run_starts,
)
from halfstar.llm.chain import PackedSequences
from halfstar.llm.frames import (
    list_array,
    struct_array,
    make_text_udf,
    hash_uniform,
    with_struct_fields,
)
from halfstar.llm.words import ALPHABETIC, Words
from halfstar.operators.joins import count_by_key, lookup_join
from halfstar.sources.scratch import materialize

UNDETERMINED = "und"
# Training sample limits: the total number of passages and the maximum characters per passage.
SAMPLE_PASSAGES = 4_000
PASSAGE_CHARACTERS = 1_000

AFFIX_BYTES = (1, 2, 3, 4)
NGRAM_BYTES = 3
NUM_HASHED_FEATURES = 1 << 17

TRAINING_STEPS = 60
SEQUENCES_PER_STEP = 96
RUNS_PER_SEQUENCE = 3
MAX_RUN_WORDS = 40
LEARNING_RATE = 0.3

_LETTER_PATTERN = r"\p{L}"
_SLICE_BYTES = 4 << 20
_MIN_LOG_POTENTIAL = -30
_SPAN_SCHEMA = "struct<lang: string, first_word: long, n_words: long>"
_RESULT_SCHEMA = (
    f"struct<lang_pred: string, score: double, spans: array<{_SPAN_SCHEMA}>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Maps hashed ``words`` to ``entries`` encoding each word's most frequent language and whether it is unambiguous."""

    words: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, labels: np.ndarray, n_labels: int) -> "Lexicon":
        """Build a lexicon from labelled word hashes. Entry 0 is reserved for out-of-vocabulary words."""
        codes, unique_indices = distinct(hashes)
        counts = np.bincount(
            codes * n_labels + labels, minlength=len(unique_indices) * n_labels
        ).reshape(-1, n_labels)
        top_labels = (counts / np.maximum(counts.sum(axis=0), 1)).argmax(axis=1)
        entries = 1 + 2 * top_labels + (np.count_nonzero(counts, axis=1) == 1)
        return cls(hashes[unique_indices], np.append(entries, 0).astype(np.int32))

    def features(
        self, words: Words, hashes: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return feature ids for the words at ``indices``, and the position in ``indices`` of each feature's word."""
        starts = words.starts[indices]
        ends = words.ends[indices]
        subwords = []
        for size in AFFIX_BYTES:
            length = np.minimum(ends - starts, size)
            subwords += [words.read(starts, length), words.read(ends - length, length)]
        ngram_counts = np.maximum(ends - starts - (NGRAM_BYTES - 1), 0)
        subwords.append(words.read(concat_ranges(starts, ngram_counts), NGRAM_BYTES))
        hashed = [
            combine(subword, np.array([kind])) & NUM_HASHED_FEATURES - 1
            for kind, subword in enumerate(subwords)
        ]

        lexicon_features = (
            NUM_HASHED_FEATURES
            + self.entries[lookup_indices(self.words, hashes[indices])]
        )
        word_indices = np.concatenate(
            [
                np.tile(np.arange(len(indices)), len(subwords)),
                lengths_to_row_indices(ngram_counts),
            ]
        )
        return (
            np.concatenate([lexicon_features, *(ids.view(np.int64) for ids in hashed)]),
            word_indices,
        )


@dataclass(frozen=True)
class LanguageTagger:
    """A fitted CRF with per-language feature ``weights`` and log-space ``transitions`` between languages."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` (the expected fraction of words in that language) and ``spans`` columns.

        A span is a sequence of consecutive words with the same most likely language, where a word is a run of letters.
        Each row is classified independently from its full text. Null texts and texts without letters get ``und`` with
        score 0, as do all texts if the training set was empty. Ties go to the language that sorts first. Empty input
        returns no rows.
        """
        return with_struct_fields(
            docs, make_text_udf(self._tag, _RESULT_SCHEMA, _SLICE_BYTES)("text")
        )

    def potentials(
        self, features: np.ndarray, word_indices: np.ndarray, n_words: int
    ) -> np.ndarray:
        """Return unary potentials per word and language, scaled so that each word's maximum is 1."""
        scores = np.stack(
            [
                np.bincount(word_indices, weights[features], n_words)
                for weights in self.weights
            ]
        )
        log_potentials = np.maximum(scores - scores.max(axis=0), _MIN_LOG_POTENTIAL)
        return np.ascontiguousarray(np.exp(log_potentials.T), np.float32)

    def _tag(self, texts: pa.Array) -> pa.Array:
        has_letters = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        words = _words(
            texts.take(
                pa.array(
                    np.arange(len(texts)), mask=~has_letters | (not self.languages)
                )
            )
        )
        hashes = words.hashes()
        codes, unique_indices = distinct(hashes)
        potentials = self.potentials(
            *self.lexicon.features(words, hashes, unique_indices), len(unique_indices)
        )
        marginals = PackedSequences(words.counts).marginals(
            potentials.take(codes, axis=0), np.exp(self.transitions)
        )

        label_names = pa.array([*self.languages, UNDETERMINED])
        doc_indices = words.owners()
        labels = marginals.argmax(axis=1)
        lang_fractions = (
            group_sums(doc_indices, marginals, len(texts))
            / np.maximum(words.counts, 1)[:, None]
        )
        span_starts = run_starts(doc_indices * len(label_names) + labels)
        spans = struct_array(
            lang=label_names.take(labels[span_starts]),
            first_word=span_starts - words.offsets[doc_indices[span_starts]],
            n_words=np.diff(span_starts, append=len(words)),
        )
        return struct_array(
            lang_pred=label_names.take(
                np.where(
                    words.counts > 0, lang_fractions.argmax(axis=1), len(self.languages)
                )
            ),
            score=np.minimum(lang_fractions.max(axis=1), 1.0),
            spans=list_array(np.searchsorted(span_starts, words.offsets), spans),
        )


def fit_language_tagger(
    docs: DataFrame, sample_passages: int = SAMPLE_PASSAGES, seed: int = 0
) -> LanguageTagger:
    """Fit the CRF on the ``text`` and ``lang`` columns, ignoring rows with no language label or no letters.

    Args:
        sample_passages: Maximum number of training passages, each at most ``PASSAGE_CHARACTERS`` long. Passages are
            sampled from anywhere in a text, balanced across languages and independent of row order.
    """
    sample = _sample_passages(docs, sample_passages, seed)
    languages, passage_labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    n_labels = max(len(languages), 1)
    words = _words(sample["text"])
    hashes = words.hashes()
    labels = passage_labels[words.owners()]

    # Build the lexicon from the first half of each passage and train the CRF on the second, so that it sees
    # out-of-vocabulary words just as it will at inference time.
    half_lengths = words.counts // 2
    lexicon_indices = concat_ranges(words.offsets[:-1], half_lengths)
    tagger = LanguageTagger(
        tuple(languages),
        Lexicon.of(hashes[lexicon_indices], labels[lexicon_indices], n_labels),
        np.zeros((n_labels, NUM_HASHED_FEATURES + 2 * n_labels + 1), np.float32),
        np.zeros((n_labels, n_labels), np.float32),
    )
    rng = np.random.default_rng(seed)
    adagrad_accumulators = [
        np.ones_like(tagger.weights),
        np.ones_like(tagger.transitions),
    ]
    for _ in range(TRAINING_STEPS if len(languages) > 1 else 0):
        indices, lengths = _splice_sequences(
            words.offsets[:-1] + half_lengths, words.counts - half_lengths, rng
        )
        grads = _compute_gradients(
            tagger,
            tagger.lexicon.features(words, hashes, indices),
            labels[indices],
            lengths,
        )
        for parameters, grad, accumulator in zip(
            (tagger.weights, tagger.transitions), grads, adagrad_accumulators
        ):
            accumulator += grad**2
            parameters += LEARNING_RATE * grad / np.sqrt(accumulator)
    return tagger


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), ALPHABETIC)


def _sample_passages(docs: DataFrame, sample_size: int, seed: int) -> pa.Table:
    """Sample one passage from each of up to ``sample_size`` texts, weighted by inverse language frequency."""
    labelled = docs.select("doc_id", "text", "lang").filter(col("lang").isNotNull())
    lang_counts = materialize(count_by_key(labelled, "lang"))
    rank = (hash_uniform(lit(seed), "doc_id", "text") * col("n")).alias("place")
    sampled = lookup_join(labelled, "lang", lang_counts, counts=lang_counts).filter(
        rank * lang_counts.count() < sample_size
    )
    max_offset = greatest(F.length("text") - PASSAGE_CHARACTERS, lit(0))
    passage = substring(
        "text", 1 + (hash_uniform("text") * max_offset).cast("int"), PASSAGE_CHARACTERS
    )
    passages = sampled.filter(col("text").rlike(_LETTER_PATTERN)).select(
        "lang", passage.alias("text"), rank
    )
    return passages.distinct().orderBy("place", "lang").limit(sample_size).toArrow()


def _splice_sequences(
    starts: np.ndarray, counts: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate random runs from the given word ranges, returning the word indices and sequence lengths."""
    range_indices = rng.integers(
        len(starts), size=SEQUENCES_PER_STEP * RUNS_PER_SEQUENCE
    )
    run_lengths = np.minimum(
        rng.integers(1, MAX_RUN_WORDS + 1, len(range_indices)), counts[range_indices]
    )
    run_offsets = starts[range_indices] + rng.integers(
        counts[range_indices] - run_lengths + 1
    )
    return concat_ranges(run_offsets, run_lengths), run_lengths.reshape(
        -1, RUNS_PER_SEQUENCE
    ).sum(axis=1)


def _compute_gradients(
    tagger: LanguageTagger,
    sparse_features: tuple[np.ndarray, np.ndarray],
    labels: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the log-likelihood gradients: observed minus expected feature and transition counts."""
    features, word_indices = sparse_features
    expected_pairs = np.zeros_like(tagger.transitions)
    potentials = tagger.potentials(features, word_indices, len(labels))
    errors = -PackedSequences(lengths).marginals(
        potentials, np.exp(tagger.transitions), expected_pairs
    )
    errors[np.arange(len(labels)), labels] += 1

    observed_pairs = np.zeros_like(expected_pairs)
    next_indices = np.flatnonzero(concat_ranges(0, lengths))
    np.add.at(observed_pairs, (labels[next_indices - 1], labels[next_indices]), 1)
    return (
        group_sums(features, errors[word_indices], tagger.weights.shape[1]).T,
        observed_pairs - expected_pairs,
    )
