"""Task-side logic of the Jaccard join: computing MinHash signatures and verifying the candidate pairs of a tile.

A tile holds either one part of a bucket, which is compared with itself, or two parts, which are compared with each
other. Its pairs stay within the task unless they are explicitly requested.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adstrata.llm import minhash
from adstrata.llm.batches import (
    CHUNK_BYTES,
    from_matrix,
    concat_ranges,
    split_by_budget,
    iter_text_chunks,
    to_matrix,
    rebatch_by_group,
)
from adstrata.llm.words import mix64

BUCKET_KEYS = ["band", "bucket"]
TILE_KEYS = [*BUCKET_KEYS, "low_part", "high_part"]
SIGNATURE_SCHEMA = "doc_id long, version long, shingles long, digest long, check long, signature array<long>"
CENTRE_COMPARISON_SCHEMA = (
    "doc_id long, crowd long, shingles long, close boolean, added array<long>"
)
# A bound decides a pair only if it holds by a margin larger than floating-point rounding error.
EPSILON = 1e-9
_PAIR_BATCH_SIZE = 2**16
_SHINGLE_LIST_TYPE = pa.list_(pa.int64())

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class JaccardComparator:
    """The `mapInArrow` functions of the Jaccard join. `needed` is the result of `minhash.compute_min_matches`.

    Tile rows must be sorted by `TILE_KEYS` and `part`, and include `doc_id`, `circle`, `copies` and `signature`.
    """

    threshold: float
    shingle_words: int
    bands: int
    needed: dict[int, int]

    def sign(self, batches: Batches) -> Batches:
        """Yield `SIGNATURE_SCHEMA` rows. Texts with the same shingles have equal `digest` and `check` checksums."""
        for chunk in iter_text_chunks(batches):
            shingles, offsets = minhash.hash_shingles(chunk["text"], self.shingle_words)
            prefix_sums = np.zeros((2, len(shingles) + 1), np.uint64)
            np.cumsum([shingles, mix64(shingles)], axis=1, out=prefix_sums[:, 1:])
            digest, checksum = np.diff(prefix_sums[:, offsets]).astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "version": chunk["version"],
                    "shingles": np.diff(offsets),
                    "digest": digest,
                    "check": checksum,
                    "signature": from_matrix(
                        minhash.compute_signatures(shingles, offsets, self.bands)
                    ),
                }
            )

    def centre(self, group: pa.Table) -> pa.Table:
        """Return one row with the group's `crowd` id and its `centre`: the shingles in over half of its texts."""
        shingle_sets = self._shingle_sets(group["text"].combine_chunks())
        shingles, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_counts=True
        )
        centre = pa.array(
            [shingles[2 * doc_freqs > len(shingle_sets)]], _SHINGLE_LIST_TYPE
        )
        return pa.table({"crowd": group["crowd"][:1], "centre": centre})

    def measure(self, batches: Batches) -> Batches:
        """Compare each `text` with its `centre` and yield `CENTRE_COMPARISON_SCHEMA` rows.

        `added` lists the text's shingles that are not in the centre; `close` flags texts within the distance bound.
        """
        for chunk in iter_text_chunks(batches):
            sets = self._shingle_sets(chunk["text"])
            centres = [centre.values.to_numpy() for centre in chunk["centre"]]
            added = [
                np.setdiff1d(doc, centre, assume_unique=True)
                for doc, centre in zip(sets, centres, strict=True)
            ]
            sizes, centre_sizes, n_added = (
                np.array(list(map(len, arrays))) for arrays in (sets, centres, added)
            )
            n_missing = centre_sizes - (sizes - n_added)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "crowd": chunk["crowd"],
                    "shingles": sizes,
                    "close": n_missing + self.threshold * n_added
                    <= (1 - self.threshold - EPSILON) * centre_sizes / 2,
                    "added": pa.array(added, _SHINGLE_LIST_TYPE),
                }
            )

    def keep_hopeful(self, batches: Batches) -> Batches:
        """Keep the tile rows that are in at least one candidate pair after signature pruning."""
        for batch, offsets in rebatch_by_group(batches, TILE_KEYS):
            is_candidate = np.zeros(len(batch), bool)
            for left, right in self._hopeful_pairs(batch, offsets):
                is_candidate[left] = is_candidate[right] = True
            yield batch.filter(is_candidate)

    def report_links(self, batches: Batches) -> Batches:
        """Yield each linked `node`, the smallest id in its local component (`other`) and its number of `links`.

        Tile rows must include `text`.
        """
        for batch, left, right, _ in self._verified(batches):
            doc_ids, nodes = np.unique(batch["doc_id"].to_numpy(), return_inverse=True)
            src = np.append(left, right)
            dst = np.append(right, left)
            degrees = np.bincount(
                nodes[src], batch["copies"].to_numpy()[dst], len(doc_ids)
            ).astype(np.int64)
            roots = _label_components(len(doc_ids), nodes[src], nodes[dst])
            yield pa.record_batch(
                {"node": doc_ids, "other": doc_ids[roots], "links": degrees}
            ).filter(degrees > 0)

    def list_links(self, batches: Batches) -> Batches:
        """Yield each link as `doc_id`, the larger `other_id` and their `similarity`. Tile rows must include `text`."""
        for batch, left, right, similarity in self._verified(batches):
            min_ids, max_ids = np.sort(
                batch["doc_id"].to_numpy()[np.array([left, right])], axis=0
            )
            yield pa.record_batch(
                {"doc_id": min_ids, "other_id": max_ids, "similarity": similarity}
            )

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        shingles, offsets = minhash.hash_shingles(texts, self.shingle_words)
        sorted_hashes = map(np.sort, np.split(shingles.view(np.int64), offsets[1:-1]))
        return [
            hashes[np.append(True, hashes[1:] != hashes[:-1])]
            for hashes in sorted_hashes
        ]

    def _hopeful_pairs(
        self, batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the candidate pairs assigned to these tiles that pass pruning, in batches of bounded size.

        A pair is assigned to the first band in which it collides. Pairs within the same `circle` are skipped.
        """
        signatures = to_matrix(batch["signature"], self.bands)
        bands, _, low, high, part, circle_ids = (
            batch[name].to_numpy() for name in [*TILE_KEYS, "part", "circle"]
        )
        sizes = np.diff(offsets)
        row_indices = np.arange(len(batch))
        high_starts = np.repeat(
            offsets[:-1] + np.add.reduceat(part == low, offsets[:-1], dtype=np.int64),
            sizes,
        )
        right_starts = np.where(low == high, row_indices + 1, high_starts)
        pair_counts = (np.repeat(offsets[1:], sizes) - right_starts) * (part == low)
        for span in split_by_budget(pair_counts, _PAIR_BATCH_SIZE):
            left = np.repeat(row_indices[span], pair_counts[span])
            right = concat_ranges(right_starts[span], pair_counts[span])
            for earlier_band, keys in enumerate(
                [circle_ids, *signatures.T[: bands[span].max()]], start=-1
            ):
                keep_mask = (keys[left] != keys[right]) | (bands[left] <= earlier_band)
                left, right = left[keep_mask], right[keep_mask]
            yield minhash.prune_candidate_pairs(signatures, left, right, self.needed)

    def _verified(self, batches: Batches) -> Iterator[tuple]:
        """Verify candidate pairs by exact Jaccard similarity, a few tiles at a time.

        Yields the tiles' rows, followed by the left row index, right row index and similarity of each link.
        """
        for batch, bounds in rebatch_by_group(batches, TILE_KEYS):
            tile_bytes = np.add.reduceat(
                pc.binary_length(batch["text"]).to_numpy(), bounds[:-1]
            )
            for span in split_by_budget(tile_bytes + np.diff(bounds) ** 2, CHUNK_BYTES):
                chunk = batch[bounds[span.start] : bounds[span.stop]]
                offsets = bounds[span.start : span.stop + 1] - bounds[span.start]
                left, right = map(
                    np.concatenate,
                    zip(*self._hopeful_pairs(chunk, offsets), strict=True),
                )
                shingles, starts = minhash.hash_shingles(
                    chunk["text"], self.shingle_words
                )
                similarity = np.empty(len(left))
                for first, end in pairwise(offsets):
                    pairs = slice(*np.searchsorted(left, [first, end]))
                    hashes = shingles[starts[first] : starts[end]]
                    counts = np.diff(starts[first : end + 1])
                    similarity[pairs] = minhash.exact_jaccard(
                        hashes, counts, left[pairs] - first, right[pairs] - first
                    )
                is_match = similarity >= self.threshold
                yield chunk, left[is_match], right[is_match], similarity[is_match]


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component. Edges must be given in both directions."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
