"""Score texts with a neural language model trained on the corpus itself.

A text is tokenized into ASCII-lowercased words followed by an end token. Each token maps to a symbol: the most
frequent tokens have their own, and all others share one with the tokens that have the same suffix. The network
predicts the symbol, and the corpus counts give the probability of the token within that symbol:

    P(token | context) = P(symbol | context) * (count + 0.5) / (sum of count + 0.5 over the symbol's tokens)

This keeps probabilities normalised over a vocabulary of any size, at a fixed cost per token.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.llm.batches import (
    CHUNK_BYTES,
    sizes_to_offsets,
    sum_partition_arrays,
    iter_text_chunks,
    to_list_array,
)
from adstrata.llm.log_bilinear import LogBilinear
from adstrata.llm.tables import in_fold, read_documents, sanitized_text
from adstrata.llm.words import Words
from adstrata.session import materialize

# Words are never empty, so this sentinel cannot collide with one.
END_TOKEN = ""
SMOOTHING = 0.5
SUFFIX_LENGTH = 2


@dataclass(frozen=True)
class Symbols:
    """The symbol vocabulary: one symbol for each of `tokens`, then one per suffix in `endings`, then a fallback.

    `masses` holds their smoothed counts. Each shared symbol includes one pseudocount for unseen tokens.
    """

    tokens: pa.Array
    endings: pa.Array
    masses: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, size: int) -> "Symbols":
        """Build at most `size` symbols from a table of `token` and `count`, reserving half for individual tokens."""
        mass = F.col("count") + SMOOTHING
        top = (
            counts.orderBy(F.desc("count"), "token")
            .limit(size // 2)
            .select("token", mass.alias("mass"))
            .toArrow()
        )
        tail = counts.filter(~F.col("token").isin(top["token"].to_pylist()))
        by_suffix = tail.groupBy(
            F.right("token", F.lit(SUFFIX_LENGTH)).alias("ending")
        ).agg(F.sum(mass).alias("mass"))
        suffixes = (
            by_suffix.orderBy(F.desc("mass"), "ending")
            .limit(size - size // 2 - 1)
            .toArrow()
        )
        fallback_mass = (tail.agg(F.sum(mass)).first()[0] or 0.0) - suffixes[
            "mass"
        ].to_numpy().sum()
        masses = np.append(
            top["mass"].to_numpy(),
            np.append(suffixes["mass"].to_numpy(), fallback_mass) + SMOOTHING,
        )
        return cls(
            top["token"].combine_chunks(), suffixes["ending"].combine_chunks(), masses
        )

    def of_tokens(self, tokens: pa.Array) -> np.ndarray:
        suffix_ids = pc.index_in(
            pc.utf8_slice_codeunits(tokens, -SUFFIX_LENGTH), self.endings
        ).fill_null(len(self.endings))
        return pc.coalesce(
            pc.index_in(tokens, self.tokens), pc.add(suffix_ids, len(self.tokens))
        ).to_numpy()


@dataclass(frozen=True)
class LanguageModel:
    """Token `counts` and a network over their symbols, trained on `total` tokens of which `distinct` are unique."""

    counts: DataFrame
    total: int
    distinct: int
    symbols: Symbols
    network: LogBilinear

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        symbol_count: int = 512,
        context_size: int = 4,
        embedding_dim: int = 16,
        rounds: int = 4,
        epochs: int = 1,
    ) -> "LanguageModel":
        """Train on every token of every row, including duplicate rows. A null text yields only the end token.

        Rows are hashed into one shard for each of `rounds`. In each round, every task trains a copy of the network on
        its partition, and the copies are averaged, weighted by token count. With no training rows, every text has
        probability 1.
        """
        texts = docs.select(sanitized_text())
        partial_counts = texts.mapInArrow(_count_tokens, "token string, count long")
        counts = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        total_tokens, vocab_size = counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        symbols = Symbols.of(counts, symbol_count)
        network = LogBilinear.untrained(
            symbols.masses / symbols.masses.sum(), context_size, embedding_dim
        )
        for round_index in range(rounds * epochs):
            shard = docs.filter(
                F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == round_index % rounds
            )
            network = _train_round(
                shard.select(sanitized_text()), symbols, network, round_index
            )
        return cls(counts, total_tokens, vocab_size, symbols, network)

    def score(self, docs: DataFrame, carried_tokens: int = 2**18) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens), `base_score` and `score` for every row.

        Both scores are log10 probabilities of the whole text: `score` under this model, and `base_score` under the
        smoothed unigram counts alone. A null or empty text is scored as the end token. Duplicate rows and rows with a
        null id each get their own result, and other columns are ignored.

        The counts of at most `carried_tokens` frequent tokens are shipped to the tasks. All other tokens are joined
        with the counts table, where no in-vocabulary token can be a hot key. The cutoff does not affect the result.
        """
        # At most 16 times `carried_tokens` tokens can pass this filter, which bounds the rows the limit has to merge.
        frequent = self.counts.filter(
            F.col("count") >= self.total / (16 * carried_tokens)
        )
        top_counts = (
            frequent.orderBy(F.desc("count"), "token")
            .limit(carried_tokens)
            .toArrow()
            .combine_chunks()
        )
        scorer = _Scorer(
            self.symbols,
            self.network,
            top_counts,
            self.total + SMOOTHING * (self.distinct + 1),
        )
        schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<string>"
        scored = docs.select(F.col("doc_id").cast("long"), sanitized_text()).mapInArrow(
            scorer.score, schema
        )
        partial_scores = materialize(
            scored.withColumn("row", F.monotonically_increasing_id())
        )

        rare_counts = partial_scores.select(
            "row", F.explode("rare").alias("token")
        ).join(self.counts, "token")
        correction = F.sum(F.log10(F.col("count") / SMOOTHING + 1))
        corrections = rare_counts.groupBy("row").agg(
            F.count("*").alias("found"), correction.alias("gain")
        )
        return partial_scores.join(corrections, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("found")).alias("n_known"),
            *[
                (F.col(name) + F.zeroifnull("gain")).alias(name)
                for name in ("base_score", "score")
            ],
        )


def tokenize(texts: pa.Array) -> Words:
    words = Words.of(pc.ascii_lower(texts))
    vocab = pa.concat_arrays(
        [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    return Words(vocab, codes, words.offsets + np.arange(len(words.offsets)))


def compute_language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every document's log10 probability under a model trained on 80% of the corpus; the rest is `held_out`."""
    docs = read_documents(spark, sf_dir)
    held_out = in_fold(1, 5)
    model = LanguageModel.fit(docs.filter(~held_out))
    n_train = F.lit(model.total).cast("long").alias("train_tokens")
    scores = model.score(docs)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        n_train,
        "base_score",
        "score",
    )


@dataclass(frozen=True)
class _Scorer:
    """Scores texts using only the token counts in `carried`. Other tokens count as unseen and are listed in `rare`."""

    symbols: Symbols
    network: LogBilinear
    carried: pa.Table
    smoothed_total: float

    def score(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            tokens = tokenize(chunk["text"])
            symbol_ids = self.symbols.of_tokens(tokens.distinct)
            indices = pc.index_in(tokens.distinct, self.carried["token"])
            counts = self.carried["count"].take(indices).fill_null(0).to_numpy()
            is_rare = (counts == 0)[tokens.codes]
            starts = tokens.offsets[:-1]
            log_count_sums = np.add.reduceat(
                np.log10(counts + SMOOTHING)[tokens.codes], starts
            )
            log_probs = self.network.log_probabilities(
                _build_symbol_sequence(tokens, symbol_ids, self.network)
            )
            log_probs -= np.log(self.symbols.masses)[symbol_ids][tokens.codes]
            rare_offsets = sizes_to_offsets(is_rare)[tokens.offsets]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": tokens.sizes,
                    "n_known": tokens.sizes - np.diff(rare_offsets),
                    "base_score": log_count_sums
                    - tokens.sizes * np.log10(self.smoothed_total),
                    "score": log_count_sums
                    + np.add.reduceat(log_probs, starts) / np.log(10),
                    "rare": to_list_array(
                        tokens.distinct.take(tokens.codes[is_rare]), rare_offsets
                    ),
                }
            )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, 2 * CHUNK_BYTES):
        tokens = tokenize(chunk["text"])
        yield pa.record_batch(
            {"token": tokens.distinct, "count": np.bincount(tokens.codes)}
        )


def _build_symbol_sequence(
    tokens: Words, symbol_ids: np.ndarray, network: LogBilinear
) -> np.ndarray:
    """Concatenate the symbols of all texts, padded so that no context window spans two texts."""
    return np.insert(
        symbol_ids[tokens.codes],
        np.repeat(tokens.offsets[:-1], network.context),
        network.padding,
    )


def _train_round(
    texts: DataFrame, symbols: Symbols, network: LogBilinear, round_index: int
) -> LogBilinear:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        replica = replace(network, state=network.state.copy())
        n_tokens = 0
        for chunk in iter_text_chunks(batches):
            tokens = tokenize(chunk["text"])
            sequence = _build_symbol_sequence(
                tokens, symbols.of_tokens(tokens.distinct), replica
            )
            replica.train(
                sequence, np.random.default_rng([round_index, zlib.crc32(sequence)])
            )
            n_tokens += len(tokens.codes)
        return np.append(replica.state, 1) * n_tokens

    sums = sum_partition_arrays(texts, train_partition, network.state.size + 1)
    if not sums[-1]:
        return network
    return replace(
        network,
        state=(sums[:-1] / sums[-1]).reshape(network.state.shape).astype(np.float32),
    )
