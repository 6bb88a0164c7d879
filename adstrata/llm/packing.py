"""Pack tokenized documents into fixed-length training sequences with little padding."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstrata.llm.batches import CHUNK_BYTES, concat_ranges, iter_text_chunks
from adstrata.llm.packing_plan import PackingPattern, plan_sequences
from adstrata.llm.tables import read_documents, sanitized_text
from adstrata.llm.tokens import Encoder, Vocabulary
from adstrata.session import materialize, get_parallelism

WINDOW_TOKENS = 2_048
TOKEN_ID_DTYPE = np.dtype("<u4")
_SALTS_PER_TASK = 8
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
]


def load_word_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the public BPE vocabulary with end-of-word markers, using id 1 as the end-of-document token."""
    return Vocabulary.load("word_bpe_49k.json", end_id=1, by_word=True, folder=folder)


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, window: int = WINDOW_TOKENS
) -> DataFrame:
    """Split documents into segments and assign each a position in a sequence of at most `window` tokens.

    Returns one row per segment: `doc_id`, its `start` within the document's `doc_tokens` tokens, its `length`, the
    token `ids` as little-endian uint32, a zero-based `sequence_id`, and its `offset` in that sequence. Segments
    are contiguous from offset 0.

    Only documents longer than `window` are split, at multiples of `window`. A null or empty text yields just the
    end-of-document token. Every row is packed, including duplicates and rows with a null id. Other columns are
    ignored, and empty input yields no rows.
    """
    segments = materialize(
        split_documents(docs, vocabulary, window), compression="zstd"
    )
    histogram = np.zeros(window + 1, np.int64)
    for length, count in segments.groupBy("length").count().collect():
        histogram[length] = count
    # Safe to broadcast: the slot table's size is bounded by the window, regardless of the segment count.
    slots = F.broadcast(
        docs.sparkSession.createDataFrame(_build_slot_table(plan_sequences(histogram)))
    )
    return (
        _rank_within_length(segments, histogram)
        .join(slots, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            *segments.columns,
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def split_documents(docs: DataFrame, vocabulary: Vocabulary, window: int) -> DataFrame:
    """Tokenize documents into full windows plus a remainder: `doc_id`, `start`, `length`, `ids` and `doc_tokens`."""

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in iter_text_chunks(batches, 2 * CHUNK_BYTES):
            encoder = encoder or Encoder(vocabulary)
            ids, offsets = encoder.documents(chunk["text"])
            doc_lengths = np.diff(offsets)
            segment_counts = -(-doc_lengths // window)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), segment_counts)
            starts = (
                concat_ranges(np.zeros_like(segment_counts), segment_counts) * window
            )
            bounds = np.append(offsets[doc_indices] + starts, len(ids))
            buffers = (bounds * TOKEN_ID_DTYPE.itemsize).astype(np.int32), ids.astype(
                TOKEN_ID_DTYPE
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": np.diff(bounds),
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
                    ),
                    "doc_tokens": doc_lengths[doc_indices],
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, start long, length long, ids binary, doc_tokens long",
    )


def assemble_sequences(
    segments: DataFrame, window: int = WINDOW_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per `pack_documents` sequence: `ids` padded to `window`, and `lengths` for attention masking."""
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids"))
    ).alias("pieces")
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        token_ids,
        window * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    sequences = segments.groupBy("sequence_id").agg(sorted_segments)
    return sequences.select(
        "sequence_id", padded.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def with_checksums(segments: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum to the output of `pack_documents` so readers can verify each segment."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def build_packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document segment's position in the 2,048-token sequences, with a checksum of its token ids."""
    return with_checksums(
        pack_documents(read_documents(spark, sf_dir), load_word_vocabulary())
    ).drop("ids")


def _rank_within_length(segments: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Assign each segment a zero-based rank among segments of the same length.

    Common lengths are salted to avoid skew. Each salt bucket (`lane`) is numbered separately and then offset.
    """
    token_counts = histogram * np.arange(len(histogram))
    load_weights = histogram / max(histogram.sum(), 1) + token_counts / max(
        token_counts.sum(), 1
    )
    salts_by_length = np.maximum(
        np.ceil(
            load_weights * _SALTS_PER_TASK * get_parallelism(segments.sparkSession)
        ),
        1,
    ).astype(int)
    num_salts = F.from_json(F.lit(str(salts_by_length.tolist())), "array<int>")[
        F.col("length").cast("int")
    ]
    salted = segments.withColumn(
        "lane", F.pmod(F.xxhash64("doc_id", "start", "doc_tokens"), num_salts)
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    # Safe to broadcast: one row per salt bucket, so at most one per length plus a few per task.
    bucket_offsets = F.broadcast(
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("before"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("doc_id", "start")
    )
    numbered = salted.withColumn("in_lane", rank_in_bucket).join(
        bucket_offsets, ["length", "lane"]
    )
    return numbered.withColumn("rank", F.col("before") + F.col("in_lane") - 1)


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build a lookup table that maps each length's rank ranges to a range of sequences and a starting offset."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for length_counts, repeats in patterns:
        offset = 0
        for length, count in length_counts.items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    sequence_id,
                    count,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )
