"""Represent the words in a batch of texts as flat arrays, avoiding per-word Python overhead."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from adstrata.llm.batches import sizes_to_offsets


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text `i` consists of `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
        words = word_lists.flatten()
        sizes = word_lists.value_lengths().to_numpy()
        # A blank text splits into one empty word.
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        if not is_nonempty.all():
            words = words.filter(is_nonempty)
            sizes = sizes * is_nonempty[sizes_to_offsets(sizes)[:-1]]
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), sizes_to_offsets(sizes)
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across processes."""
        word_bytes = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return pd.util.hash_array(word_bytes, categorize=False)[self.codes]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def count_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (row, column) pairs and their counts. Values must be below 2**31."""
    pairs, counts = np.unique(
        rows.astype(np.int64) << 32 | columns.astype(np.int64), return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts
