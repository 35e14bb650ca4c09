"""Multinomial logistic regression, fitted on a bounded sample of labelled rows and applied on the executors."""

from dataclasses import dataclass

import numpy as np

from halfstar.llm.bags import NUM_FEATURES, Bags

NUM_SELECTED_FEATURES = 96
MIN_DOCUMENT_FREQUENCY = 3
ITERATIONS = 200
# L1 regularisation strength on the standardised coefficients, relative to the loss summed over all examples.
SPARSITY = 1.0


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exponentials = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exponentials / exponentials.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Softmax:
    """A linear model on dense inputs, with one column of ``weights`` and one entry in ``biases`` per class."""

    weights: np.ndarray
    biases: np.ndarray

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the unnormalised log-probabilities for each row."""
        return inputs @ self.weights + self.biases

    @classmethod
    def fit(cls, inputs: np.ndarray, labels: np.ndarray, n_classes: int) -> "Softmax":
        """Minimise L1-regularised log loss by accelerated proximal gradient descent (FISTA; Beck and Teboulle 2009).

        One synthetic example per class, placed at the feature mean, keeps the fit finite even if classes are missing.
        """
        mean = inputs.sum(axis=0) / max(len(inputs), 1)
        std = np.sqrt(np.square(inputs - mean).sum(axis=0) / max(len(inputs), 1))
        std[std < 1e-5] = np.inf
        scaled = np.pad((inputs - mean) / std, ((0, n_classes), (0, 1))).astype(
            np.float32
        )
        scaled[:, -1] = 1
        one_hot_labels = np.eye(n_classes, dtype=np.float32)[
            np.append(labels, np.arange(n_classes)).astype(np.intp)
        ]

        step_size = 2 / np.linalg.eigvalsh(scaled.T @ scaled)[-1]
        shrinkage = np.append(np.full(len(mean), SPARSITY * step_size), 0).astype(
            np.float32
        )[:, None]
        coefs = lookahead = np.zeros((scaled.shape[1], n_classes), np.float32)
        for iteration in range(ITERATIONS):
            updated = lookahead - step_size * (
                scaled.T @ (softmax(scaled @ lookahead) - one_hot_labels)
            )
            prev_coefs = coefs
            coefs = updated - np.clip(updated, -shrinkage, shrinkage)
            lookahead = coefs + iteration / (iteration + 3) * (coefs - prev_coefs)
        weights = coefs[:-1].astype(np.float64) / std[:, None]
        return cls(weights, coefs[-1] - mean @ weights)


@dataclass(frozen=True)
class BagClassifier:
    """A linear classifier on the most discriminative ``features`` of a bag."""

    features: np.ndarray
    model: Softmax

    def logits(self, bags: Bags) -> np.ndarray:
        """Return the unnormalised log-probabilities for each bag."""
        return self.model.logits(bags.dense(self.features))

    @classmethod
    def fit(cls, bags: Bags, labels: np.ndarray, n_classes: int) -> "BagClassifier":
        """Select the features most correlated with each class and fit the model on their union."""
        rows, feature_ids, values = bags.cells()
        n = max(len(bags), 1)
        sums = np.bincount(feature_ids, values, NUM_FEATURES)
        sum_sq_dev = (
            np.bincount(feature_ids, values * values, NUM_FEATURES) - sums**2 / n
        )
        candidates = np.flatnonzero(
            (np.bincount(feature_ids, minlength=NUM_FEATURES) >= MIN_DOCUMENT_FREQUENCY)
            & (sum_sq_dev > 1e-9)
        )
        top_features = []
        for label in range(n_classes):
            cross_products = np.bincount(
                feature_ids, values * (labels == label)[rows], NUM_FEATURES
            )
            cross_products = (
                cross_products - sums * np.count_nonzero(labels == label) / n
            )
            scores = np.abs(cross_products[candidates]) / np.sqrt(
                sum_sq_dev[candidates]
            )
            top_features.append(
                candidates[np.argsort(-scores, kind="stable")[:NUM_SELECTED_FEATURES]]
            )
        features = np.unique(np.concatenate(top_features))
        return cls(features, Softmax.fit(bags.dense(features), labels, n_classes))
