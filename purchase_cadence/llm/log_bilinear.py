"""A log-bilinear language model trained by noise-contrastive estimation (NCE; Mnih and Teh, 2012).

The embeddings of the previous two symbols are projected by position-specific matrices and summed into a predicted
embedding. A symbol's score is the dot product of that with its target embedding, plus a bias, plus its log-probability
under the noise distribution. An untrained model therefore equals that distribution, and training learns the effect of
the context.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np

BATCH_TOKENS = 2048
# Each group of this many tokens in a shuffled batch shares noise samples, so they can be scored with a matrix product.
TOKENS_PER_DRAW, NOISE_SAMPLES = 32, 8
LEARNING_RATE, MATRIX_LEARNING_RATE = 0.15, 0.02
# Adagrad's initial sum of squared gradients, which keeps updates small for symbols with few occurrences.
INITIAL_ACCUMULATOR = 1.0
INITIAL_SCALE = 0.1
ROWS_PER_MATMUL = 256
TOKENS_PER_LOOKUP = 2**14


@dataclass(frozen=True)
class LogBilinear:
    """Model parameters: each symbol's `noise` probability, and all `weights` in one flat vector for averaging."""

    noise: np.ndarray
    dimension: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, noise: np.ndarray, dimension: int, rng: np.random.Generator
    ) -> Self:
        """Initialise to the noise distribution, with small random context embeddings and all-zero target embeddings."""
        model = cls(
            noise,
            dimension,
            np.zeros(2 * (len(noise) + dimension) * dimension + len(noise), np.float32),
        )
        contexts, _, matrices, _ = model.parts(model.weights)
        contexts[:] = rng.normal(0, INITIAL_SCALE, contexts.shape)
        matrices[:] = np.tile(np.eye(dimension), (2, 1))
        return model

    def parts(self, vector: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split a weight vector into views: context embeddings, target embeddings, two stacked matrices, and biases."""
        n_symbols = len(self.noise)
        tables = vector[:-n_symbols].reshape(-1, self.dimension)
        return (
            tables[:n_symbols],
            tables[n_symbols : 2 * n_symbols],
            tables[2 * n_symbols :],
            vector[-n_symbols:],
        )

    def gradient(self, trigrams: np.ndarray, noise_symbols: np.ndarray) -> np.ndarray:
        """Compute the NCE log-likelihood gradient, contrasting each target with its group's row of `noise_symbols`."""
        contexts, targets, matrices, biases = self.parts(self.weights)
        context_symbols = trigrams[:, :2]
        target_symbols = trigrams[:, 2]
        inputs = contexts.take(context_symbols, axis=0).reshape(len(trigrams), -1)
        predicted = inputs @ matrices
        predicted_groups = predicted.reshape(len(noise_symbols), -1, self.dimension)
        positives = targets.take(target_symbols, axis=0)
        negatives = targets.take(noise_symbols, axis=0)

        logit_offsets = biases - np.float32(np.log(noise_symbols.shape[1]))
        positive_error = _sigmoid(
            -np.einsum("ij,ij->i", predicted, positives) - logit_offsets[target_symbols]
        )
        negative_error = _sigmoid(
            predicted_groups @ negatives.transpose(0, 2, 1)
            + logit_offsets[noise_symbols][:, None]
        )
        grad_predicted = positive_error[:, None] * positives - (
            negative_error @ negatives
        ).reshape(predicted.shape)

        # Pass the dtype by name: `np.add.at` is 25 times slower on an unpickled dtype object.
        gradient = np.zeros(len(self.weights), self.weights.dtype.name)
        grad_contexts, grad_targets, grad_matrices, grad_biases = self.parts(gradient)
        grad_matrices[:] = inputs.T @ grad_predicted
        _scatter_add_rows(grad_contexts, context_symbols, grad_predicted @ matrices.T)
        _scatter_add_rows(
            grad_targets, target_symbols, positive_error[:, None] * predicted
        )
        _scatter_add_rows(
            grad_targets,
            noise_symbols,
            -negative_error.transpose(0, 2, 1) @ predicted_groups,
        )
        np.add.at(grad_biases, target_symbols, positive_error)
        np.add.at(
            grad_biases, noise_symbols.ravel(), -negative_error.sum(axis=1).ravel()
        )
        return gradient

    def normalised(self) -> "TrigramScores":
        """Build a scoring model with the exact normalising constant precomputed for every context.

        The exponential of a score is a product of one factor for each context position, so the sums over all
        symbols, for all pairs of context symbols, are matrix products.
        """
        contexts, targets, matrices, biases = self.parts(self.weights)
        first_proj, second_proj = (
            contexts @ matrix for matrix in np.split(matrices, 2)
        )
        offsets = biases + np.log(self.noise)
        second_factors = np.exp(targets @ second_proj.T, dtype=np.float64)
        blocks = np.array_split(first_proj, len(first_proj) // ROWS_PER_MATMUL + 1)
        log_sums = [
            np.log(np.exp(block @ targets.T + offsets) @ second_factors).astype(
                np.float32
            )
            for block in blocks
        ]
        return TrigramScores(
            first_proj, second_proj, targets, offsets, np.concatenate(log_sums)
        )


@dataclass(frozen=True)
class TrigramScores:
    """Precomputed scoring tables of a trained model: projected context embeddings and each context's log normaliser."""

    older: np.ndarray
    newer: np.ndarray
    targets: np.ndarray
    offsets: np.ndarray
    log_sums: np.ndarray

    def log_probabilities(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each trigram's last symbol given its first two."""
        result = np.empty(len(trigrams))
        for start in range(0, len(trigrams), TOKENS_PER_LOOKUP):
            rows = slice(start, start + TOKENS_PER_LOOKUP)
            first, second, third = trigrams[rows].T
            predicted = self.older.take(first, axis=0) + self.newer.take(second, axis=0)
            scores = np.einsum("ij,ij->i", predicted, self.targets.take(third, axis=0))
            result[rows] = scores + self.offsets[third] - self.log_sums[first, second]
        return result


class Trainer:
    """Trains a copy of a model on trigrams using Adagrad."""

    def __init__(self, model: LogBilinear, rng: np.random.Generator) -> None:
        self.model = replace(model, weights=model.weights.copy())
        self.tokens_seen = 0
        self._random = rng
        self._cumulative_noise = np.cumsum(model.noise)[:-1]
        self._squares = np.full_like(model.weights, INITIAL_ACCUMULATOR)
        self._rates = np.full_like(model.weights, LEARNING_RATE)
        model.parts(self._rates)[2][:] = MATRIX_LEARNING_RATE

    def learn(self, trigrams: np.ndarray) -> None:
        """Train for one epoch over the shuffled trigrams."""
        shuffled = trigrams.take(self._random.permutation(len(trigrams)), axis=0)
        remainder_start = len(shuffled) - len(shuffled) % TOKENS_PER_DRAW
        for batch in filter(
            len,
            np.split(
                shuffled, [*range(0, remainder_start, BATCH_TOKENS), remainder_start]
            ),
        ):
            uniform_samples = self._random.random(
                (max(len(batch) // TOKENS_PER_DRAW, 1), NOISE_SAMPLES)
            )
            gradient = self.model.gradient(
                batch, np.searchsorted(self._cumulative_noise, uniform_samples)
            )
            self._squares += gradient * gradient
            gradient *= self._rates
            self.model.weights[:] += gradient / np.sqrt(self._squares)
        self.tokens_seen += len(trigrams)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Scatter-add whole rows in place, using flat indices because `np.add.at` is many times faster with them."""
    width = table.shape[1]
    np.add.at(
        table.reshape(-1),
        (row_indices.reshape(-1, 1) * width + np.arange(width)).ravel(),
        values.ravel(),
    )
