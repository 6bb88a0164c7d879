"""Encode texts as token ids with a pretrained tokenizer from the `tokenizers` library."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from adstrata.llm.batches import from_list_array, split_by_budget, to_list_array
from adstrata.llm.words import Words

_REMEMBERED_BYTES = 2**25
# The library uses a few hundred bytes of memory per token while encoding.
_ENCODE_BATCH_BYTES = 2**16
_STEMS_PER_TEXT = 256
_ID_LIST_TYPE = pa.list_(pa.uint32())
# A plain word is Latin letters, which are unaffected by normalization, and at most one trailing punctuation mark.
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]?$"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON `definition`, which is shipped to the executors, and its end-of-document token id.

    `by_word` requires a BPE with an end-of-word suffix that lowercases, drops whitespace and splits off punctuation.
    Each task then encodes a word only once, which gives the same ids in about a quarter of the time.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def load(
        cls,
        file_name: str,
        end_id: int,
        by_word: bool = False,
        folder: str | None = None,
    ) -> "Vocabulary":
        """Load a tokenizer file from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
                encoding="utf-8"
            ),
            end_id,
            by_word,
        )


class Encoder:
    """Per-task tokenizer."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        self._word_ends = [
            token_id
            for token, token_id in self._tokenizer.get_vocab().items()
            if token.endswith(suffix)
        ]
        self._stems = _TokenCache()
        self._rests = _TokenCache()
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def documents(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with `end_id` appended to each text, and the offsets of the texts."""
        ids, offsets = (
            self._word_by_word(texts)
            if self._vocabulary.by_word
            else from_list_array(self._encode(texts))
        )
        return np.insert(
            ids, offsets[1:], self._vocabulary.end_id
        ), offsets + np.arange(len(offsets))

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each plain word as a lowercased stem plus a remainder, and any other word as a remainder only."""
        words = Words.of(texts.cast(pa.string()))
        is_plain = pc.match_substring_regex(words.distinct, _PLAIN_WORD_PATTERN)
        stripped = pc.ascii_rtrim(words.distinct, _PUNCTUATION)
        punctuation = pc.if_else(
            pc.equal(stripped, words.distinct),
            "",
            pc.utf8_slice_codeunits(words.distinct, -1),
        )
        stem_ids = self._stems.ids_of(
            pc.if_else(is_plain, pc.ascii_lower(stripped), ""), self._encode_stems
        )
        remainder_ids = self._rests.ids_of(
            pc.if_else(is_plain, punctuation, words.distinct), self._encode
        )
        interleave_order = np.arange(2 * len(stem_ids)).reshape(2, -1).T.ravel()
        flat_ids, part_offsets = from_list_array(
            pa.concat_arrays([stem_ids, remainder_ids]).take(interleave_order)
        )
        ids, word_offsets = from_list_array(
            to_list_array(flat_ids, part_offsets[::2]).take(words.codes)
        )
        return ids, word_offsets[words.offsets]

    def _encode_stems(self, stems: pa.Array) -> pa.Array:
        """Encode stems in space-joined batches, then split the ids at end-of-word tokens."""
        batch_offsets = np.append(np.arange(0, len(stems), _STEMS_PER_TEXT), len(stems))
        ids, _ = from_list_array(
            self._encode(pc.binary_join(to_list_array(stems, batch_offsets), " "))
        )
        end_offsets = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        if len(end_offsets) != len(stems):
            raise ValueError("this tokenizer does not work word by word")
        return to_list_array(ids, np.append(0, end_offsets))

    def _encode(self, texts: pa.Array) -> pa.Array:
        chunks = [pa.array([], _ID_LIST_TYPE)]
        for span in split_by_budget(
            pc.binary_length(texts).to_numpy(), _ENCODE_BATCH_BYTES
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[span].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(chunks)


class _TokenCache:
    """Cache of token ids keyed by text. Grows up to `_REMEMBERED_BYTES` and never evicts."""

    def __init__(self):
        self._texts = pa.array([""])
        self._ids = pa.array([[]], _ID_LIST_TYPE)

    def ids_of(
        self, texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each text's token ids, calling `encode` only on the distinct cache misses."""
        num_cached = len(self._texts)
        dict_array = pa.concat_arrays([self._texts, texts]).dictionary_encode()
        ids = pa.concat_arrays([self._ids, encode(dict_array.dictionary[num_cached:])])
        if dict_array.dictionary.nbytes + ids.nbytes < _REMEMBERED_BYTES:
            self._texts, self._ids = dict_array.dictionary, ids
        return ids.take(dict_array.indices[num_cached:])
