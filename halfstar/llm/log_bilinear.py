"""The language model's log-bilinear network, which predicts a symbol from the previous two.

Each context symbol has an embedding, and each of the two context positions has a projection matrix. The projected
embeddings sum to a predicted vector. Its dot product with a symbol's target embedding, plus a bias, is that symbol's
log-score relative to its unigram frequency. Trigrams are (3, n) arrays of symbols, with the target in the last row.
"""

from dataclasses import dataclass, replace

import numpy as np

NOISE_SAMPLES = 16

_SCORING_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class LogBilinear:
    """A log-bilinear network holding unigram ``frequencies`` and a flat array of all trainable ``parameters``."""

    frequencies: np.ndarray
    dimensions: int
    parameters: np.ndarray

    @classmethod
    def initial(
        cls, frequencies: np.ndarray, embedding_dim: int, seed: int
    ) -> "LogBilinear":
        """Create a network with random context embeddings that initially predicts the unigram distribution."""
        n_parameters = len(frequencies) * (2 * embedding_dim + 1) + 2 * embedding_dim**2
        network = cls(frequencies, embedding_dim, np.zeros(n_parameters, np.float32))
        contexts, _, projections, _ = network.unpacked(network.parameters)
        contexts[:] = np.random.default_rng(seed).normal(0, 0.1, contexts.shape)
        projections[:] = np.eye(embedding_dim)
        return network

    def with_parameters(self, parameters: np.ndarray) -> "LogBilinear":
        """Return a new network that uses a copy of the given parameters."""
        return replace(self, parameters=parameters.astype(np.float32))

    def unpacked(self, flat: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split parameters or gradients into views: context embeddings, target embeddings, projections and biases."""
        n, d = len(self.frequencies), self.dimensions
        contexts, targets, projections, biases = np.split(
            flat, np.cumsum([n * d, n * d, 2 * d * d])
        )
        return (
            contexts.reshape(n, d),
            targets.reshape(n, d),
            projections.reshape(2, d, d),
            biases,
        )

    def contrastive_gradient(
        self, trigrams: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the noise-contrastive log-likelihood gradient, given ``noise`` sampled from the unigram distribution.

        All trigrams share the noise samples, so scoring them takes a single matrix product.
        """
        contexts, targets, projections, biases = self.unpacked(self.parameters)
        *context_symbols, symbols = trigrams.astype(np.intp)
        lag2_vectors, lag1_vectors = contexts @ projections
        predicted = lag2_vectors.take(context_symbols[0], axis=0) + lag1_vectors.take(
            context_symbols[1], axis=0
        )
        true_targets = targets.take(symbols, axis=0)
        log_odds = biases - np.float32(np.log(len(noise)))
        grad_pos = _sigmoid(
            -np.einsum("ij,ij->i", predicted, true_targets) - log_odds[symbols]
        )[:, None]
        grad_neg = -_sigmoid(predicted @ targets[noise].T + log_odds[noise])

        gradient = np.zeros_like(self.parameters)
        grad_contexts, grad_targets, grad_projections, grad_biases = self.unpacked(
            gradient
        )
        _scatter_add(grad_targets, symbols, grad_pos * predicted)
        grad_biases += np.bincount(symbols, grad_pos[:, 0], len(biases)) + np.bincount(
            noise, grad_neg.sum(axis=0), len(biases)
        )
        _scatter_add(grad_targets, noise, grad_neg.T @ predicted)
        grad_predicted = grad_pos * true_targets + grad_neg @ targets[noise]
        for position, symbol_ids in enumerate(context_symbols):
            grad_projected = np.zeros_like(contexts)
            _scatter_add(grad_projected, symbol_ids, grad_predicted)
            grad_projections[position] = contexts.T @ grad_projected
            grad_contexts += grad_projected @ projections[position].T
        return gradient


class NoiseContrastiveTrainer:
    """Trains a private copy of a network with AdaGrad."""

    def __init__(
        self, network: LogBilinear, batch_size: int, learning_rate: float, seed: int
    ) -> None:
        self.network = network.with_parameters(network.parameters)
        self._minibatch = batch_size
        self._learning_rate = learning_rate
        self._squares = np.full_like(network.parameters, 0.1)
        self._random = np.random.default_rng(seed)
        self._cumulative = np.cumsum(network.frequencies)[:-1]

    def train(self, trigrams: np.ndarray) -> None:
        """Run one training pass over the trigrams. Minibatches are strided so that each covers many texts."""
        n_batches = -(-trigrams.shape[1] // self._minibatch)
        for batch_index in range(n_batches):
            quantiles = (
                np.arange(NOISE_SAMPLES) + self._random.random(NOISE_SAMPLES)
            ) / NOISE_SAMPLES
            noise = np.searchsorted(self._cumulative, quantiles)
            gradient = self.network.contrastive_gradient(
                trigrams[:, batch_index::n_batches], noise
            )
            self._squares += gradient**2
            self.network.parameters[:] += (
                self._learning_rate * gradient / np.sqrt(self._squares)
            )


class NormalisedNetwork:
    """Computes a network's exact log-probabilities, normalised over all symbols in each context.

    An unnormalised probability is a product of one factor per position. The normalisers for all context pairs can
    therefore be precomputed with one matrix product, and scoring a token costs a dot product instead of a softmax.
    """

    def __init__(self, network: LogBilinear) -> None:
        contexts, self._targets, projections, biases = network.unpacked(
            network.parameters
        )
        self._predictions = contexts @ projections
        self._biases = biases + np.log(network.frequencies)
        lag2_logits, lag1_logits = self._predictions @ self._targets.T
        lag2_max = lag2_logits.max(axis=1, keepdims=True)
        lag1_max = lag1_logits.max(axis=1, keepdims=True)
        sum_exp = (
            np.exp(lag2_logits - lag2_max + self._biases)
            @ np.exp(lag1_logits - lag1_max, dtype=np.float64).T
        )
        self._log_normalisers = (np.log(sum_exp) + lag2_max + lag1_max.T).astype(
            np.float32
        )

    def log_probabilities(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each trigram's last symbol given the previous two."""
        log_probs = np.empty(trigrams.shape[1])
        for start in range(0, len(log_probs), _SCORING_BATCH_SIZE):
            lag2, lag1, symbols = trigrams[
                :, start : start + _SCORING_BATCH_SIZE
            ].astype(np.intp)
            predicted = self._predictions[0].take(lag2, axis=0) + self._predictions[
                1
            ].take(lag1, axis=0)
            scores = (
                np.einsum("ij,ij->i", predicted, self._targets.take(symbols, axis=0))
                + self._biases[symbols]
            )
            log_probs[start : start + _SCORING_BATCH_SIZE] = (
                scores - self._log_normalisers[lag2, lag1]
            )
        return log_probs


def _scatter_add(out: np.ndarray, row_indices: np.ndarray, vectors: np.ndarray) -> None:
    """Add each vector to its row of ``out`` in place. Uses flat indices, which are much faster in ``np.add.at``."""
    width = out.shape[1]
    np.add.at(
        out.ravel(),
        (row_indices[:, None] * width + np.arange(width)).ravel(),
        vectors.ravel(),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
