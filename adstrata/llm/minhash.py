"""Word shingling, MinHash signatures, candidate pair pruning and exact Jaccard verification."""

import math
from bisect import bisect_left
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adstrata.llm.batches import sizes_to_offsets, concat_ranges
from adstrata.llm.words import Words, count_pairs, mix64

# Four 16-bit values fit in one long, so a band can be used directly as its LSH bucket key.
VALUES_PER_BAND = 4
VALUES_PER_ROUND = 32
_COLUMN_BATCH_SIZE = 2_048


def hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash for each shingle of `size` lowercased words, and each text's offset into the hashes.

    A text with fewer than `size` words yields one shingle of all its words. A text without words yields none.
    """
    words = Words.of(pc.utf8_lower(texts))
    hashes = np.append(words.hashes(), np.zeros(size, np.uint64))
    shingle_counts = np.maximum(words.sizes - size + 1, words.sizes > 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    word_counts = np.repeat(words.sizes, shingle_counts)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(size):
        shingles = mix64(shingles + hashes[starts + offset] * (offset < word_counts))
    return shingles, sizes_to_offsets(shingle_counts)


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, num_bands: int
) -> np.ndarray:
    """Compute a MinHash signature of `num_bands` longs per text. All texts without shingles share one signature."""
    has_shingles = np.diff(offsets) > 0
    hashes = shingles.astype(np.uint32)
    permuted = np.empty(len(shingles), np.uint32)
    seeds = mix64(np.arange(1, num_bands * VALUES_PER_BAND + 1, dtype=np.uint64))
    min_hashes = np.zeros((len(has_shingles), len(seeds)), np.uint64)
    for index, (mask, multiplier) in enumerate(seeds.view(np.uint32).reshape(-1, 2)):
        np.multiply(
            np.bitwise_xor(hashes, mask, out=permuted), multiplier | 1, out=permuted
        )
        min_hashes[has_shingles, index] = np.minimum.reduceat(
            permuted, offsets[:-1][has_shingles]
        )
    return mix64(min_hashes).astype(np.uint16).view(np.int64)


def chance_of_reaching(threshold: float, matches: int, compared: int) -> float:
    """Return the posterior P(similarity >= `threshold`), given that `matches` of `compared` signature values match.

    Under a uniform prior the posterior is a beta distribution, whose tail is this binomial sum.
    """
    trials = compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(matches + 1)
    )


def compute_min_matches(
    threshold: float, tolerance: float, num_hashes: int
) -> dict[int, int]:
    """Map each round's cumulative hash count to the fewest matches for which `chance_of_reaching` >= `tolerance`."""
    round_ends = [*range(VALUES_PER_ROUND, num_hashes, VALUES_PER_ROUND), num_hashes]
    return {
        compared: bisect_left(
            range(compared),
            tolerance,
            key=partial(chance_of_reaching, threshold, compared=compared),
        )
        for compared in round_ends
    }


def prune_candidate_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_matches: dict[int, int],
) -> tuple[np.ndarray, ...]:
    """Return the row pairs that pass every round of signature comparison. A pair is pruned as soon as it fails one.

    This is BayesLSH-Lite, from Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing" (2012).
    """
    values = signatures.view(np.uint16)
    matches = np.zeros(len(left), np.int16)
    start = 0
    for stop, required_matches in min_matches.items():
        matches += (values[left, start:stop] == values[right, start:stop]).sum(
            axis=1, dtype=np.int16
        )
        is_candidate = matches >= required_matches
        left = left[is_candidate]
        right = right[is_candidate]
        matches = matches[is_candidate]
        start = stop
    return left, right


def exact_jaccard(
    shingles: np.ndarray, counts: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute exact Jaccard similarity for pairs in a small set of texts. Text i has the next `counts[i]` shingles.

    Shingles that occur in every text or in only one are simply counted. The rest, which are few for
    near-duplicates, are intersected with a matrix product.
    """
    num_texts = len(counts)
    columns, rows, _ = count_pairs(
        np.unique(shingles, return_inverse=True)[1],
        np.repeat(np.arange(num_texts), counts),
    )
    set_sizes = np.bincount(rows)
    doc_freqs = np.bincount(columns)
    intersection_sizes = np.full(len(left), np.count_nonzero(doc_freqs == num_texts))
    is_partly_shared = (doc_freqs > 1) & (doc_freqs < num_texts)
    rows = rows[is_partly_shared[columns]]
    columns = (np.cumsum(is_partly_shared) - 1)[columns[is_partly_shared[columns]]]
    for start in range(0, is_partly_shared.sum(), _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros((num_texts, columns[batch][-1] - start + 1), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        intersection_sizes += (incidence @ incidence.T)[left, right].astype(np.int64)
    return intersection_sizes / (
        set_sizes[left] + set_sizes[right] - intersection_sizes
    )
