"""A log-bilinear language model trained by noise-contrastive estimation (NCE; Mnih and Teh, 2012).

The context embeddings are multiplied by position-specific matrices and summed to predict the next embedding.
A symbol's score is the dot product of that prediction with its output embedding, plus a bias, plus the log of its
unigram probability in the training text.
"""

from dataclasses import dataclass

import numpy as np

from adstrata.llm.linear import sigmoid

BATCH_SIZE = 2_048
NOISE_SAMPLES = 16
LEARNING_RATE = 0.2
# Number of examples that share noise samples, so the noise can be scored with a matrix product.
_NOISE_GROUP_SIZE = 64
_SCORING_BATCH_SIZE = 4_096
_CACHE_BLOCK_ROWS = 64


@dataclass(frozen=True)
class LogBilinear:
    """Next-symbol model with unigram noise distribution `shares`. Symbol `len(shares)` pads the start of a text.

    `state` holds all parameters in its first row and AdaGrad's accumulated squared gradients in its second, so
    models from different tasks can be averaged as plain arrays.
    """

    shares: np.ndarray
    context: int
    dimensions: int
    state: np.ndarray

    @classmethod
    def untrained(
        cls, unigram_probs: np.ndarray, context: int, dimensions: int
    ) -> "LogBilinear":
        """Create a model that predicts `unigram_probs` regardless of context."""
        num_params = (
            2 * len(unigram_probs) + 1 + context * dimensions
        ) * dimensions + len(unigram_probs)
        model = cls(
            unigram_probs, context, dimensions, np.zeros((2, num_params), np.float32)
        )
        input_embeddings, position_weights, _, _ = model._parameters(model.state[0])
        input_embeddings[:] = np.random.default_rng(0).normal(
            0, 0.1, input_embeddings.shape
        )
        position_weights[:] = np.tile(np.eye(dimensions), (context, 1)) / context**0.5
        model.state[1] = 1
        return model

    @property
    def padding(self) -> int:
        return len(self.shares)

    def train(self, stream: np.ndarray, rng: np.random.Generator) -> None:
        """Train in place for one epoch. Each text in `stream` must be preceded by `context` padding symbols."""
        indices = rng.permutation(np.flatnonzero(stream != self.padding))
        indices = np.resize(
            indices, -(-len(indices) // _NOISE_GROUP_SIZE) * _NOISE_GROUP_SIZE
        )
        noise = rng.choice(
            len(self.shares),
            (len(indices) // _NOISE_GROUP_SIZE, NOISE_SAMPLES),
            p=self.shares,
        )
        params, squared_grad_sums = self.state
        for start in range(0, len(indices), BATCH_SIZE):
            batch = indices[start : start + BATCH_SIZE]
            batch_noise = noise[
                start // _NOISE_GROUP_SIZE : (start + BATCH_SIZE) // _NOISE_GROUP_SIZE
            ]
            grad = self.gradient(
                self._contexts(stream, batch), stream[batch], batch_noise
            )
            squared_grad_sums += grad * grad
            params -= LEARNING_RATE * grad / np.sqrt(squared_grad_sums)

    def gradient(
        self, contexts: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the NCE loss. Each group of targets shares one row of `noise` samples."""
        input_embeddings, position_weights, output_embeddings, biases = (
            self._parameters(self.state[0])
        )
        context_embeddings = input_embeddings.take(contexts, axis=0).reshape(
            len(targets), -1
        )
        predicted = context_embeddings @ position_weights
        grouped = predicted.reshape(len(noise), -1, self.dimensions)
        target_embeddings = output_embeddings.take(targets, axis=0)
        noise_embeddings = output_embeddings.take(noise, axis=0)
        # The log unigram probability in each score cancels against the log noise probability.
        offsets = biases - np.log(noise.shape[1], dtype=biases.dtype)
        target_errors = (
            sigmoid(
                np.einsum("ij,ij->i", predicted, target_embeddings) + offsets[targets]
            )[:, None]
            - 1
        )
        noise_errors = sigmoid(
            grouped @ noise_embeddings.transpose(0, 2, 1) + offsets[noise][:, None]
        )

        grad_predicted = target_errors * target_embeddings + (
            noise_errors @ noise_embeddings
        ).reshape(predicted.shape)
        grad = np.zeros_like(self.state[0])
        grad_inputs, grad_positions, grad_outputs, grad_biases = self._parameters(grad)
        _scatter_add(grad_inputs, contexts, grad_predicted @ position_weights.T)
        grad_positions[:] = context_embeddings.T @ grad_predicted
        _scatter_add(grad_outputs, targets, target_errors * predicted)
        _scatter_add(grad_outputs, noise, noise_errors.transpose(0, 2, 1) @ grouped)
        _scatter_add(
            grad_biases,
            np.append(targets, noise),
            np.append(target_errors, noise_errors.sum(axis=1)),
        )
        return grad

    def log_probabilities(self, stream: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each non-padding symbol, normalised over the full vocabulary."""
        input_embeddings, position_weights, output_embeddings, biases = (
            self._parameters(self.state[0])
        )
        weights = np.vstack(
            [output_embeddings.T, biases + np.log(self.shares)], dtype=np.float32
        )
        predicted = np.ones((_SCORING_BATCH_SIZE, len(weights)), np.float32)
        indices = np.flatnonzero(stream != self.padding)
        log_probs = np.empty(len(indices))
        weights_by_symbol = weights.T.copy()
        for start in range(0, len(indices), _SCORING_BATCH_SIZE):
            batch = indices[start : start + _SCORING_BATCH_SIZE]
            predicted = predicted[: len(batch)]
            predicted[:, :-1] = (
                input_embeddings.take(self._contexts(stream, batch), axis=0).reshape(
                    len(batch), -1
                )
                @ position_weights
            )
            target_scores = np.einsum(
                "ij,ij->i", predicted, weights_by_symbol.take(stream[batch], axis=0)
            )
            log_probs[start : start + len(batch)] = target_scores - _log_sum_exp(
                predicted, weights
            )
        return log_probs

    def _contexts(self, stream: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return stream.take(np.arange(-self.context, 0)[:, None] + indices).T

    def _parameters(self, flat_params: np.ndarray) -> list[np.ndarray]:
        """Return views of the input embeddings, stacked position matrices, output embeddings and biases."""
        row_offsets = np.cumsum(
            [len(self.shares) + 1, self.context * self.dimensions, len(self.shares)]
        )
        *matrices, biases = np.split(flat_params, row_offsets * self.dimensions)
        return [*(matrix.reshape(-1, self.dimensions) for matrix in matrices), biases]


def _log_sum_exp(predicted: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the log-sum-exp of each row's scores over all symbols."""
    totals = np.empty(len(predicted), np.float32)
    ones = np.ones(weights.shape[1], np.float32)
    scores = np.empty((_CACHE_BLOCK_ROWS, len(ones)), np.float32)
    # Convert to base 2 because exp2 is twice as fast as exp.
    base2_weights = np.ascontiguousarray(weights / np.log(2), np.float32)
    with np.errstate(all="ignore"):
        for start in range(0, len(predicted), _CACHE_BLOCK_ROWS):
            rows = predicted[start : start + _CACHE_BLOCK_ROWS]
            block = np.matmul(rows, base2_weights, out=scores[: len(rows)])
            totals[start : start + len(rows)] = np.exp2(block, out=block) @ ones
        log_totals = np.log(totals)
    # Training keeps the totals near 1, so the slower, numerically stable fallback is rarely needed.
    if (is_unstable := ~(np.abs(log_totals) < 60)).any():
        log_totals[is_unstable] = np.logaddexp.reduce(
            predicted[is_unstable] @ weights, axis=1
        )
    return log_totals


def _scatter_add(
    matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray
) -> None:
    """Add `values` in place at `row_indices`, which may repeat. `np.add.at` is much slower on unpickled arrays."""
    flat_indices = (
        np.arange(matrix.size).reshape(matrix.shape).take(row_indices, axis=0)
    )
    matrix += np.bincount(flat_indices.ravel(), values.ravel(), matrix.size).reshape(
        matrix.shape
    )
