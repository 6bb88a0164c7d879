"""Shared utilities for the linear text models: feature hashing, bounded training samples and an optimizer."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adstrata.llm.batches import (
    from_list_array,
    apply_text_udf,
    sizes_to_offsets,
    to_list_array,
)
from adstrata.llm.tables import deterministic_uniform, sanitized_text
from adstrata.llm.words import Words, count_pairs
from adstrata.session import materialize

# Maximum number of feature values that a fit collects to the driver, at eight bytes each.
MAX_CELLS = 4_000_000


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row `i` has `values[j]` in `columns[j]`, for `offsets[i] <= j < offsets[i + 1]`."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(
        cls, row_count: int, *entries: tuple[np.ndarray, np.ndarray, np.ndarray]
    ) -> "SparseRows":
        """Build the matrix from (rows, columns, values) arrays in coordinate (COO) format."""
        rows, columns, values = map(np.concatenate, zip(*entries, strict=True))
        order = np.argsort(rows, kind="stable")
        sizes = np.bincount(rows, minlength=row_count)
        return cls(
            sizes_to_offsets(sizes),
            columns[order].astype(np.int32),
            values[order].astype(np.float32),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector."""
        sums = np.zeros(len(self.offsets) - 1)
        non_empty = np.diff(self.offsets) > 0
        sums[non_empty] = np.add.reduceat(
            weights.take(self.columns) * self.values, self.offsets[:-1][non_empty]
        )
        return sums

    def gradient(self, row_grads: np.ndarray, n_features: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector."""
        return np.bincount(
            self.columns,
            np.repeat(row_grads, np.diff(self.offsets)) * self.values,
            n_features,
        )


def hash_word_features(
    words: Words, n_features: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return COO entries with the square root of each hashed word's relative frequency in its text.

    Every text with at least one word has unit L2 norm.
    """
    rows, columns, counts = count_pairs(
        words.owners, words.hashes() % np.uint64(n_features)
    )
    return rows, columns, np.sqrt(counts / words.sizes[rows])


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for at most `max_rows` labelled documents, sampled by a hash of the id.

    Null labels are ignored. If an id has several labels or texts, the maximum is used. Only the sampled
    labels are broadcast, and only their texts are shuffled.
    """
    labelled = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    labelled = materialize(labelled.join(docs.select("doc_id"), "doc_id", "left_semi"))
    # Downsample first so that the input to the limit's single task does not grow with the number of partitions.
    candidates = labelled.filter(
        deterministic_uniform("sample") * labelled.count() < 2 * max_rows + 100
    )
    sampled_labels = F.broadcast(
        candidates.orderBy(deterministic_uniform("sample")).limit(max_rows)
    )
    texts = docs.select("doc_id", sanitized_text()).join(sampled_labels, "doc_id")
    return materialize(
        texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )


def collect_examples(
    sample: DataFrame,
    featurize: Callable[[pa.Array], SparseRows],
    max_cells: int = MAX_CELLS,
) -> tuple[SparseRows, np.ndarray]:
    """Collect the features and labels of a sample from `sample_labelled_documents`.

    Features are computed in tasks, and only as many rows as fit into `max_cells` are collected.
    """

    def featurize_batch(texts: pa.Array) -> pa.Array:
        matrix = featurize(texts)
        arrays = [
            to_list_array(matrix.columns, matrix.offsets),
            to_list_array(matrix.values, matrix.offsets),
        ]
        return pa.StructArray.from_arrays(arrays, ["columns", "values"])

    features = apply_text_udf(
        featurize_batch, "struct<columns: array<int>, values: array<float>>"
    )
    examples = sample.select(
        deterministic_uniform("sample").alias("draw"), "label", features.alias("made")
    ).select("draw", "label", "made.*")
    running_total = F.sum(F.size("columns")).over(
        Window.orderBy("draw").rowsBetween(Window.unboundedPreceding, 0)
    )
    table = (
        examples.withColumn("so_far", running_total)
        .filter(F.col("so_far") <= max_cells)
        .toArrow()
    )
    (columns, offsets), (values, _) = from_list_array(
        table["columns"]
    ), from_list_array(table["values"])
    return SparseRows(offsets, columns, values), table["label"].to_numpy()


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Minimise an objective that returns its value and gradient, using L-BFGS with backtracking line search."""
    x, history = x0, deque(maxlen=8)
    loss, grad = objective(x)
    for _ in range(steps):
        direction = -_apply_inverse_hessian(grad, history)
        for step_size in 0.5 ** np.arange(30):
            next_loss, next_grad = objective(x + step_size * direction)
            if next_loss <= loss + 1e-4 * step_size * (grad @ direction):
                break
        if not loss - next_loss > 1e-9 * abs(loss):
            break
        if direction @ (next_grad - grad) > 0:
            history.append((step_size * direction, next_grad - grad))
        x = x + step_size * direction
        loss = next_loss
        grad = next_grad
    return x


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from recent steps (L-BFGS two-loop recursion)."""
    if not history:
        return grad / max(1.0, np.linalg.norm(grad))
    result, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
