"""A log-bilinear language model (Mnih and Teh 2012), trained by noise-contrastive estimation on a whole corpus.

Each text is tokenized into ASCII-lowercased words followed by an end-of-sequence (EOS) token. The vocabulary is
unbounded, so the model is factored through a fixed number of symbols (word classes): each of the most frequent words
has its own symbol, and all other words are hashed to a symbol by suffix.

    P(token | previous two tokens) = P(symbol | previous two symbols) * P(token | symbol)

The first factor is the neural model. The second uses exact counts of all training tokens, kept in a distributed table.
Additive smoothing gives each distinct token a pseudocount of 0.5, and each suffix symbol another 0.5 for unseen tokens.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, pmod, xxhash64

from halfstar.llm.arrays import (
    distinct,
    mix64,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
    row_sums,
)
from halfstar.llm.buckets import bucket_documents
from halfstar.llm.frames import slice_by_bytes
from halfstar.llm.log_bilinear import (
    LogBilinear,
    NoiseContrastiveTrainer,
    NormalisedNetwork,
)
from halfstar.llm.words import Words
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize

SUFFIX_BYTES = 3
NUM_SUFFIX_SYMBOLS = 512
NUM_WORD_SYMBOLS = 1024
EMBEDDING_DIM = 16
# Training uses one corpus shard per learning rate and averages parameters across tasks after each shard.
LEARNING_RATES = (0.06, 0.03, 0.015)
# The minibatch size is chosen to give this many steps, then clamped to the MINIBATCH_SIZES range.
TARGET_STEPS = 2_000
MINIBATCH_SIZES = (128, 4096)
SMOOTHING = 0.5

# Symbol id and token id for EOS, also used to pad the context at the start of a text.
_END_SYMBOL = 0
_BATCH_BYTES = 6 << 20
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class _Tokens:
    """Dictionary-encoded tokens: ``codes`` index the distinct ``types``, whose suffix symbols are in ``endings``."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words.of(pc.ascii_lower(texts))
        hashes = np.insert(
            words.hashes().view(np.int64), words.offsets[1:], _END_SYMBOL
        )
        suffixes = np.insert(words.endings(SUFFIX_BYTES), words.offsets[1:], 0)
        self.offsets = lengths_to_offsets(words.counts + 1)
        self.codes, unique_indices = distinct(hashes)
        self.types = hashes[unique_indices]
        self.endings = np.where(
            self.types == _END_SYMBOL,
            _END_SYMBOL,
            1 + mix64(suffixes[unique_indices]) % NUM_SUFFIX_SYMBOLS,
        ).astype(np.int16)

    def trigrams(self, common: np.ndarray) -> np.ndarray:
        """Return a (3, n_tokens) array of the symbols at positions i - 2, i - 1 and i for each token i."""
        ranks = lookup_indices(common, self.types)
        symbols = np.where(
            ranks < 0, self.endings, 1 + NUM_SUFFIX_SYMBOLS + ranks
        ).astype(np.int16)[self.codes]
        positions = concat_ranges(0, np.diff(self.offsets))
        return np.stack(
            [
                np.where(positions < lag, _END_SYMBOL, np.roll(symbols, lag))
                for lag in (2, 1, 0)
            ]
        )


@dataclass(frozen=True)
class SymbolTable:
    """The ``common`` words with their own symbols, and per-symbol counts of training ``tokens`` and distinct ``types``."""

    common: np.ndarray
    tokens: np.ndarray
    types: np.ndarray

    @property
    def masses(self) -> np.ndarray:
        """Each symbol's smoothed count."""
        n_types = np.maximum(self.types, 1)
        n_types[1 : 1 + NUM_SUFFIX_SYMBOLS] = self.types[1 : 1 + NUM_SUFFIX_SYMBOLS] + 1
        return self.tokens + SMOOTHING * n_types


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the ``vocabulary`` (count ``n`` per ``token`` hash), the symbol table and the network."""

    vocabulary: DataFrame
    symbols: SymbolTable
    network: LogBilinear

    @property
    def train_tokens(self) -> int:
        """The number of tokens the model was trained on."""
        return int(self.symbols.tokens.sum())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities per row.

        ``score`` comes from the model and ``base_score`` from a smoothed unigram baseline. Each text is scored in full
        and independently, regardless of its id. A null or empty text is a single EOS token. Other columns are ignored,
        and empty input returns no rows.

        Texts are shuffled once into buckets. Tokens are deduplicated within each bucket before the vocabulary join, so
        even the most frequent word contributes only one row per bucket.
        """
        texts = docs.select(col("doc_id").cast("long"), "text")
        buckets = bucket_documents(
            texts, _BATCH_BYTES, min_buckets=get_shuffle_partitions(docs.sparkSession)
        )
        by_bucket = (
            buckets.rows.select("bucket", "record.*")
            .repartition("bucket")
            .groupBy("bucket")
        )
        requests = by_bucket.applyInArrow(
            _build_token_requests, "asker long, token long"
        )
        cogrouped = by_bucket.cogroup(
            requests.join(self.vocabulary.hint("shuffle_hash"), "token").groupBy(
                "asker"
            )
        )
        symbols = self.symbols
        network = NormalisedNetwork(self.network)
        return cogrouped.applyInArrow(
            lambda rows, vocab: _score_bucket(symbols, network, rows, vocab),
            _SCORES_SCHEMA,
        )


def fit_language_model(docs: DataFrame, seed: int = 0) -> LanguageModel:
    """Count all tokens in ``docs`` and train the network for one epoch.

    Each task runs stochastic gradient steps on its own partition, and Spark averages the parameters. The network
    therefore depends slightly on the input partitioning; the counts do not. Duplicate rows are counted and null texts
    are treated as empty. If there are no documents, all symbols are equally likely.
    """
    partial_counts = docs.select("text").mapInArrow(
        _count_tokens, "token long, ending short, n long"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(
            F.min("ending").alias("ending"), F.sum("n").alias("n")
        )
    )
    symbols = _build_symbol_table(counts)

    network = LogBilinear.initial(
        symbols.masses / symbols.masses.sum(), EMBEDDING_DIM, seed
    )
    batch_size = int(np.clip(symbols.tokens.sum() // TARGET_STEPS, *MINIBATCH_SIZES))
    for shard, learning_rate in enumerate(LEARNING_RATES):
        texts = docs.filter(
            pmod(xxhash64(lit(seed), "doc_id"), lit(len(LEARNING_RATES))) == shard
        ).select("text")
        new_trainer = partial(
            NoiseContrastiveTrainer, network, batch_size, learning_rate, seed + shard
        )
        updates = texts.mapInArrow(
            partial(_train_partition, new_trainer, symbols.common),
            "i long, value float, n long",
        )
        means = (
            updates.groupBy("i")
            .agg((F.sum(col("value") * col("n")) / F.sum("n")).alias("value"))
            .toArrow()
        )
        if len(means):
            network = network.with_parameters(means.sort_by("i")["value"].to_numpy())
    return LanguageModel(counts.select("token", "n"), symbols, network)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes=_BATCH_BYTES):
            tokens = _Tokens(batch["text"][row_slice])
            yield pa.record_batch(
                {
                    "token": tokens.types,
                    "ending": tokens.endings,
                    "n": np.bincount(tokens.codes),
                }
            )


def _build_symbol_table(counts: DataFrame) -> SymbolTable:
    top_words = (
        counts.filter(col("token") != _END_SYMBOL)
        .orderBy(desc("n"), "token")
        .limit(NUM_WORD_SYMBOLS)
        .collect()
    )
    totals = np.zeros((1 + NUM_SUFFIX_SYMBOLS + len(top_words), 2), np.int64)
    for suffix_symbol, *token_and_type_counts in (
        counts.groupBy("ending").agg(F.sum("n"), count("*")).collect()
    ):
        totals[suffix_symbol] = token_and_type_counts
    for symbol, word in enumerate(top_words, start=1 + NUM_SUFFIX_SYMBOLS):
        totals[symbol] = word.n, 1
        totals[word.ending] -= totals[symbol]
    return SymbolTable(
        np.array([word.token for word in top_words], np.int64), *totals.T
    )


def _train_partition(
    new_trainer: Callable[[], NoiseContrastiveTrainer],
    common: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield each parameter's updated ``value`` with the partition's token count."""
    trainer, n_tokens = new_trainer(), 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            trigrams = _Tokens(batch["text"][row_slice]).trigrams(common)
            trainer.train(trigrams)
            n_tokens += trigrams.shape[1]
    if n_tokens:
        values = trainer.network.parameters
        yield pa.record_batch(
            {
                "i": np.arange(len(values)),
                "value": values,
                "n": np.full(len(values), n_tokens),
            }
        )


def _build_token_requests(rows: pa.Table) -> pa.Table:
    unique_tokens = _Tokens(rows["text"]).types
    return pa.table(
        {
            "asker": pa.repeat(rows["bucket"][0], len(unique_tokens)),
            "token": unique_tokens,
        }
    )


def _score_bucket(
    symbols: SymbolTable, network: NormalisedNetwork, rows: pa.Table, vocab: pa.Table
) -> pa.Table:
    tokens = _Tokens(rows["text"])
    counts = np.append(vocab["n"].to_numpy(), 0)[
        lookup_indices(vocab["token"].to_numpy(), tokens.types)
    ]
    log_counts = row_sums(np.log10(counts + SMOOTHING)[tokens.codes], tokens.offsets)
    trigrams = tokens.trigrams(symbols.common)
    symbol_log_ratios = (
        network.log_probabilities(trigrams) - np.log(symbols.masses)[trigrams[2]]
    )
    n_tokens = np.diff(tokens.offsets)
    unigram_mass = symbols.tokens.sum() + SMOOTHING * (symbols.types.sum() + 1)
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_tokens": n_tokens,
            "n_known": row_sums(np.sign(counts)[tokens.codes], tokens.offsets),
            "base_score": log_counts - n_tokens * np.log10(unigram_mass),
            "score": log_counts
            + row_sums(symbol_log_ratios, tokens.offsets) / np.log(10),
        }
    )
