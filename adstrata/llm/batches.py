"""Running numpy on Arrow batches inside tasks, with memory that does not depend on the size of a partition."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstrata.llm.tables import sanitized_text

CHUNK_BYTES = 2**21


def split_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut items into runs that cost at most `budget`. An item that costs more makes a run of its own."""
    ends, start = np.cumsum(costs, dtype=np.int64), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(
                np.searchsorted(ends, ends[start] - costs[start] + budget, side="right")
            ),
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about `size` bytes of `text`. No text is cut."""
    for batch in batches:
        for span in split_by_budget(pc.binary_length(batch["text"]).to_numpy(), size):
            yield batch[span]
            # Arrow would keep what it has freed, where numpy cannot use it.
            pa.default_memory_pool().release_unused()


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """The column that `function` computes from chunks of the column `text`."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(chunk["text"])
                for chunk in iter_text_chunks([pa.record_batch({"text": texts})])
            ]
        )

    return F.arrow_udf(apply, result_type)(sanitized_text())


def sum_partition_arrays(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> np.ndarray:
    """The sum of the arrays of `size` numbers that `function` makes of each partition.

    They are added up by a shuffle, so that one array is collected however many partitions there are.
    """

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = function(batches).astype(np.float64)
        filled = np.flatnonzero(values)
        yield pa.record_batch({"cell": filled, "value": values[filled]})

    sums = (
        rows.mapInArrow(cells, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(size)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows that are sorted by `keys` so that no group is split, and give the offsets of the groups.

    Unlike `applyInArrow`, this lets one numpy call work on thousands of small groups.
    """
    open_group = None
    for batch in filter(len, batches):
        rows = batch if open_group is None else pa.concat_batches([open_group, batch])
        values = np.array([rows[key].to_numpy() for key in keys])
        starts = np.flatnonzero(
            np.append(True, (values[:, 1:] != values[:, :-1]).any(axis=0))
        )
        open_group = rows[starts[-1] :]
        if len(starts) > 1:
            yield rows[: starts[-1]], starts
    if open_group is not None:
        yield open_group, np.array([0, len(open_group)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some runs starts when they are laid end to end, and where the last one stops."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from `start` up to `start + size` for each pair, laid end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a column of lists without nulls."""
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per list, filled up with zeros to `width`."""
    values, offsets = from_list_array(lists)
    if len(values) == len(lists) * width:
        return values.reshape(len(lists), width)
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix
