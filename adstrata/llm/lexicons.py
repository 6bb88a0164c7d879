"""Match lexicon terms in texts, and mine new lexicons from labelled texts.

A term is a word such as `idiot`, or a stem such as `idio*`. Words are compared in lower case, without punctuation.
"""

import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstrata.llm.batches import iter_text_chunks
from adstrata.llm.linear import SparseRows, collect_examples
from adstrata.llm.words import Words, count_pairs

STEM_LENGTHS = (7, 6, 5, 4, 3)
# Terms are frequent in a text if they occur at least twice and make up at least this fraction of its words.
MIN_TERM_DENSITY = 0.006
MIN_PRECISION = 0.75
# Minimum log-likelihood ratio of a mined term against the base rate.
MIN_EVIDENCE = 6.0
MAX_CANDIDATES = 4_096
# Maximum term families (terms sharing a prefix) one text can support, so duplicates cannot get all its words selected.
_FAMILIES_PER_TEXT = 3
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_TYPOGRAPHIC_MARKS = "¡¿«»“”„‘’…–—"


@dataclass(frozen=True)
class Lexicons:
    """Named lists of terms. Term `i` belongs to the lexicon `names[homes[i]]`."""

    names: list[str]
    terms: pa.Array
    homes: np.ndarray

    @classmethod
    def of(cls, lexicons: Mapping[str, Sequence[str]]) -> "Lexicons":
        """Build from named term lists. A term that appears in several lists is assigned to the first."""
        lexicon_ids: dict[str, int] = {}
        for lexicon_id, terms in enumerate(lexicons.values()):
            lexicon_ids = dict.fromkeys(terms, lexicon_id) | lexicon_ids
        return cls(
            list(lexicons),
            pa.array(list(lexicon_ids), pa.string()),
            np.array(list(lexicon_ids.values()), int),
        )

    def find(self, texts: pa.Array) -> "Hits":
        """Find the longest matching term for each word."""
        words = _tokenize_without_punctuation(texts)
        longest_match = pc.coalesce(
            *[pc.index_in(form, self.terms) for form in _get_word_forms(words.distinct)]
        )
        term_ids = longest_match.fill_null(-1).to_numpy()[words.codes]
        rows, term_ids, counts = count_pairs(
            words.owners[term_ids >= 0], term_ids[term_ids >= 0]
        )
        by_lexicon = np.zeros((len(texts), len(self.names)), np.int64)
        np.add.at(by_lexicon, (rows, self.homes[term_ids]), counts)
        return Hits(rows, term_ids, by_lexicon, words.sizes)


@dataclass(frozen=True)
class Hits:
    """Matches as parallel `rows` and `terms` arrays, with per-text hit counts `by_lexicon` and number of `words`."""

    rows: np.ndarray
    terms: np.ndarray
    by_lexicon: np.ndarray
    words: np.ndarray


def is_frequent(hit_counts: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    return (hit_counts >= 2) & (hit_counts >= MIN_TERM_DENSITY * word_counts)


def mine_terms(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Return two lists of terms: those that predict a high `label` when present, and those that do when frequent.

    Terms are counted in tasks, and only the top `MAX_CANDIDATES` by log-likelihood ratio are collected. They are then
    selected greedily in rank order, each only if it is supported by texts that earlier terms have not explained.
    """
    prior = sample.agg(F.avg("label")).first()[0]
    if not prior or prior >= MIN_PRECISION:
        return [], []
    partial_counts = sample.mapInArrow(
        _count_term_features, "term string, dwelt boolean, marked double, texts long"
    )
    counts = partial_counts.groupBy("term", "dwelt").agg(
        F.sum("marked").alias("marked"), F.sum("texts").alias("texts")
    )
    precision = F.round(F.col("marked") / F.col("texts"), 9)
    kl_div = precision * F.log(precision / prior) + F.zeroifnull(
        (1 - precision) * F.log((1 - precision) / (1 - prior))
    )
    scored = counts.withColumn("evidence", F.col("texts") * kl_div).filter(
        precision >= MIN_PRECISION
    )
    most_specific_first = (
        F.col("term").endswith("*"),
        F.length("term").desc(),
        "term",
        "dwelt",
    )
    ranked = scored.filter(F.col("evidence") >= MIN_EVIDENCE).orderBy(
        F.desc("evidence"), *most_specific_first
    )
    candidates = _drop_redundant_stems(ranked.limit(MAX_CANDIDATES).toArrow())

    terms = candidates["term"].combine_chunks()
    freq_flags = candidates["dwelt"].to_numpy()
    matrix, _ = collect_examples(
        sample.filter("label > 0.5"),
        lambda texts: _build_feature_matrix(texts, terms, freq_flags),
    )
    selected = _select_supported_features(matrix, terms.to_pylist(), freq_flags)
    return (
        terms.filter(selected & ~freq_flags).to_pylist(),
        terms.filter(selected & freq_flags).to_pylist(),
    )


def _tokenize_without_punctuation(texts: pa.Array) -> Words:
    lowercased = pc.utf8_lower(texts)
    _, offsets, content = lowercased.buffers()
    cleaned = pa.py_buffer(content.to_pybytes().translate(_PUNCTUATION_TO_SPACE))
    words = Words.of(
        pa.Array.from_buffers(
            lowercased.type, len(lowercased), [None, offsets, cleaned]
        )
    )
    return Words(
        pc.utf8_trim(words.distinct, _TYPOGRAPHIC_MARKS).cast(pa.string()),
        words.codes,
        words.offsets,
    )


def _get_word_forms(words: pa.Array) -> list[pa.Array]:
    """Return the words and their stems, longest first. A stem is null where the word is shorter than its length."""
    lengths = pc.utf8_length(words)
    stems = {
        size: pc.utf8_replace_slice(words, size, 2**31 - 1, "*")
        for size in STEM_LENGTHS
    }
    return [
        words,
        *(
            pc.if_else(pc.greater_equal(lengths, size), stem, None)
            for size, stem in stems.items()
        ),
    ]


def _extract_term_features(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the term vocabulary and, per (text, term) pair, the row, the term id and whether the term is frequent."""
    words = _tokenize_without_punctuation(texts)
    encoded = pa.concat_arrays(_get_word_forms(words.distinct)).dictionary_encode()
    pair_counts = []
    for word_to_term in (
        encoded.indices.fill_null(-1).to_numpy().reshape(len(STEM_LENGTHS) + 1, -1)
    ):
        term_ids = word_to_term[words.codes]
        pair_counts.append(
            count_pairs(words.owners[term_ids >= 0], term_ids[term_ids >= 0])
        )
    rows, term_ids, counts = map(np.concatenate, zip(*pair_counts, strict=True))
    return encoded.dictionary, rows, term_ids, is_frequent(counts, words.sizes[rows])


def _count_term_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        vocab, rows, term_ids, frequent_mask = _extract_term_features(chunk["text"])
        labels = chunk["label"].to_numpy()[rows]
        for freq_flag, selector in ((False, slice(None)), (True, frequent_mask)):
            label_sums = np.bincount(
                term_ids[selector], labels[selector], len(vocab)
            ).astype(np.float64)
            doc_freqs = np.bincount(term_ids[selector], minlength=len(vocab))
            counts = {
                "term": vocab,
                "dwelt": np.full(len(vocab), freq_flag),
                "marked": label_sums,
                "texts": doc_freqs,
            }
            yield pa.record_batch(counts).filter(doc_freqs > 0)


def _drop_redundant_stems(candidates: pa.Table) -> pa.Table:
    """Drop stems whose `evidence` does not exceed that of their best matching word by at least `MIN_EVIDENCE`.

    Otherwise `los*` would be selected on the evidence for `loser`, and flag every text with the Spanish `los`.
    A stem that is redundant as either a presence or a frequency feature is dropped as both.
    Candidates must be sorted by descending `evidence`.
    """
    rows = candidates.to_pylist()
    best_word_evidence = {}
    for word in (row for row in rows if not row["term"].endswith("*")):
        for size in STEM_LENGTHS:
            best_word_evidence.setdefault(
                (f"{word['term'][:size]}*", word["dwelt"]), word["evidence"]
            )
    gains = [
        row["evidence"] - best_word_evidence.get((row["term"], row["dwelt"]), 0)
        for row in rows
    ]
    redundant_stems = candidates["term"].filter(np.array(gains) < MIN_EVIDENCE)
    return candidates.filter(pc.invert(pc.is_in(candidates["term"], redundant_stems)))


def _build_feature_matrix(
    texts: pa.Array, candidates: pa.Array, freq_flags: np.ndarray
) -> SparseRows:
    """Build a binary text-by-candidate matrix. `freq_flags` marks the candidates that count only when frequent."""
    vocab, rows, term_ids, frequent_mask = _extract_term_features(texts)
    entries = []
    for flag in (False, True):
        columns = (
            pc.index_in(vocab, pc.if_else(freq_flags == flag, candidates, None))
            .fill_null(-1)
            .to_numpy()[term_ids]
        )
        is_active = (columns >= 0) & (frequent_mask | (not flag))
        entries.append((rows[is_active], columns[is_active], np.ones(is_active.sum())))
    return SparseRows.of(len(texts), *entries)


def _select_supported_features(
    matrix: SparseRows, terms: list[str], freq_flags: np.ndarray
) -> np.ndarray:
    """Greedily select, in order, the features supported by at least two texts, and return them as a mask.

    A stem is skipped if it matches exactly the same texts as its already selected word.
    """
    rows = np.repeat(np.arange(len(matrix.offsets) - 1), np.diff(matrix.offsets))
    order = np.argsort(matrix.columns, kind="stable")
    bounds = np.searchsorted(matrix.columns[order], np.arange(len(terms) + 1))
    row_families = defaultdict(set)
    seen = set()
    selected = np.zeros(len(terms), bool)
    for index, term in enumerate(terms):
        family, matches = term[: min(STEM_LENGTHS)], tuple(
            rows[order[bounds[index] : bounds[index + 1]]].tolist()
        )
        support = [
            row
            for row in matches
            if family in row_families[row]
            or len(row_families[row]) < _FAMILIES_PER_TEXT
        ]
        if len(support) >= 2 and (family, freq_flags[index], hash(matches)) not in seen:
            selected[index] = True
            seen.add((family, freq_flags[index], hash(matches)))
            for row in support:
                row_families[row].add(family)
    return selected
