import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from adstrata.llm import tokens
from adstrata.llm.packing import (
    assemble_sequences,
    pack_documents,
    build_packed_documents,
    load_word_vocabulary,
)
from adstrata.llm.packing_plan import (
    iter_integer_partitions,
    fit_least_squares_patterns,
    nonnegative_least_squares,
    plan_sequences,
)
from adstrata.llm.tables import DOCUMENTS
from adstrata.llm.tokens import Encoder, Vocabulary
from adstrata.sources.snapshot import read_table
from tests.llm.corpus import documents, generate_text, with_clashing_columns


def reference_token_ids(vocabulary: Vocabulary, texts: list) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def checked_sequence_lengths(chunks: list, window: int) -> list[int]:
    """Assert that every sequence is contiguous and fits the context window, then return their lengths."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) <= window
    return list(sequence_lengths.values())


def test_integer_partitions_sum_to_window_size():
    assert set(iter_integer_partitions(6, 3, 6)) == {
        (6,),
        (5, 1),
        (4, 2),
        (4, 1, 1),
        (3, 3),
        (3, 2, 1),
        (2, 2, 2),
    }


def test_nonnegative_least_squares_satisfies_kkt_conditions():
    rng = np.random.default_rng(0)
    matrix = rng.random((20, 60))
    target = rng.normal(1, 2, 20)
    solution = nonnegative_least_squares(matrix, target)
    negative_gradient = (target - matrix @ solution) @ matrix
    assert solution.min() == 0 < solution.max()
    assert (
        negative_gradient.max() < 1e-7
        and np.abs(negative_gradient[solution > 0]).max() < 1e-7
    )


@pytest.mark.parametrize("scale", [1, 10**8])
def test_least_squares_alone_packs_nearly_all_chunks(scale):
    lengths = np.random.default_rng(1).integers(1, 2_049, 200_000)
    remaining_counts = np.bincount(lengths, minlength=2_049) * scale
    patterns = fit_least_squares_patterns(remaining_counts, depth=3, bins=256)
    assert all(
        pattern.total() <= 3 and 2_040 < sum(pattern.elements()) <= 2_048
        for pattern, _ in patterns
    )
    assert (
        remaining_counts.min() >= 0
        and remaining_counts.sum() < 0.05 * len(lengths) * scale
    )


@pytest.mark.parametrize("longest", [1, 9, 400, 2_048])
def test_plan_packs_each_chunk_once_with_little_padding(longest):
    lengths = np.random.default_rng(2).integers(1, longest + 1, 30_000)
    packed_counts = Counter()
    patterns = plan_sequences(np.bincount(lengths, minlength=2_049))
    for pattern, repeats in patterns:
        assert 0 < sum(pattern.elements()) <= 2_048
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == Counter(lengths.tolist())
    assert sum(repeats for _, repeats in patterns) <= 1.005 * lengths.sum() / 2_048 + 1


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 9_000)
    rng = random.Random(3)
    vocabulary = load_word_vocabulary()
    fragments = [
        *" \t\n\x0b\x1c\x85  ́\0.'!1Σİß😀中",
        "'s",
        "'LL",
        "word",
        "e",
        "<|endoftext|>",
    ]
    encoder = Encoder(vocabulary)
    for extra_fragments in [[], [*"JÉÿ×,?", " ", " ", " "]] * 4:
        texts = [
            "".join(rng.choices(fragments + extra_fragments, k=rng.randrange(25)))
            for _ in range(40)
        ]
        ids, offsets = encoder.documents(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(vocabulary, texts)


def test_per_word_encoding_rejects_incompatible_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        Encoder(Vocabulary.load("byte_bpe_50k.json", end_id=1, by_word=True)).documents(
            pa.array(["two words"])
        )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_through_assembled_sequences(spark, name):
    rng = random.Random(4)
    vocabulary = Vocabulary.load(name, end_id=1, by_word=name.startswith("word"))
    edge_cases = [None, "", "a " * 63, generate_text(rng, 30_000)]
    texts = [
        *(generate_text(rng, rng.randrange(60), "fr") for _ in range(200)),
        *edge_cases,
    ]
    chunks = pack_documents(
        with_clashing_columns(documents(spark, texts)), vocabulary, window=64
    )
    sequences = {
        row["sequence_id"]: row
        for row in assemble_sequences(chunks, 64, pad_id=7).collect()
    }
    rows = chunks.orderBy("start").collect()
    restored = [[] for _ in texts]
    for chunk in rows:
        assert chunk["start"] == len(restored[chunk["doc_id"]])
        ids = np.frombuffer(sequences[chunk["sequence_id"]]["ids"], "<u4")
        restored[chunk["doc_id"]] += ids[
            chunk["offset"] : chunk["offset"] + chunk["length"]
        ].tolist()
    assert restored == reference_token_ids(vocabulary, texts)
    assert len(checked_sequence_lengths(rows, 64)) == len(sequences)
    for _, ids, lengths in sequences.values():
        assert np.frombuffer(ids, "<u4")[sum(lengths) :].tolist() == [7] * (
            64 - sum(lengths)
        )


def test_packs_duplicate_rows_and_rows_with_null_ids(spark):
    docs = documents(
        spark, ["one two three"] * 120, ids=[5] * 40 + [None] * 40 + list(range(10, 50))
    )
    assert (
        checked_sequence_lengths(
            pack_documents(docs, load_word_vocabulary(), window=16).collect(), 16
        )
        == [16] * 30
    )
    assert pack_documents(documents(spark, []), load_word_vocabulary()).collect() == []


def test_sample_documents_are_fully_packed_with_little_padding(spark, sample_folder):
    texts = dict(
        read_table(spark, sample_folder, DOCUMENTS).select("doc_id", "text").collect()
    )
    expected = dict(
        zip(
            texts,
            reference_token_ids(load_word_vocabulary(), list(texts.values())),
            strict=True,
        )
    )
    chunks = build_packed_documents(spark, sample_folder).collect()
    assert sorted(chunk[:5] for chunk in chunks) == sorted(
        (
            doc_id,
            start,
            len(chunk_tokens),
            zlib.crc32(np.array(chunk_tokens, "<u4")),
            len(ids),
        )
        for doc_id, ids in expected.items()
        for start in range(0, len(ids), 2_048)
        for chunk_tokens in [ids[start : start + 2_048]]
    )
    assert np.mean(checked_sequence_lengths(chunks, 2_048)) > 0.995 * 2_048
