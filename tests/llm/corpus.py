"""Builders for small test corpora. All words, insults and chat turns in this folder are synthetic."""

import random
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er in an on he",
    "de": "sch ung ei be ge ach",
    "fr": "eau oi ré que ai ç",
    "es": "os ña ci ja ez í",
}
# Column names that the operators use internally or in their output.
CLASHING_COLUMNS = (
    "row rest version document spans lines hash check rank score label count rate copies shard block part lane "
    "length ids token domain turns record_id"
).split()


def make_vocabulary(language: str) -> list[str]:
    return [
        "".join(parts)
        for size in (1, 2, 3)
        for parts in product(SYLLABLES[language].split(), repeat=size)
    ]


def generate_text(
    rng: random.Random, num_words: int, language: str = "en", line_words: int = 12
) -> str:
    """Generate text with Zipf-distributed words, `line_words` per line."""
    vocabulary = make_vocabulary(language)
    words = rng.choices(
        vocabulary, [1 / rank for rank in range(1, len(vocabulary) + 1)], k=num_words
    )
    return "\n".join(
        " ".join(words[start : start + line_words])
        for start in range(0, num_words, line_words)
    )


def replace_random_words(rng: random.Random, text: str, replacements: list[str]) -> str:
    """Replace randomly chosen words in `text`, one for each item in `replacements`."""
    words = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(words)), len(replacements)), replacements, strict=True
    ):
        words[index] = word
    return " ".join(words)


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, **extra_columns: list
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text` with three partitions. IDs default to a sequence starting at 0."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_columns}.items()
    }
    return spark.createDataFrame(pa.table({"doc_id": ids, **columns})).repartition(3)


def make_integer_df(
    spark: SparkSession, column_name: str, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame with `doc_id` and one integer column."""
    columns = [pa.array([row[index] for row in rows], pa.int64()) for index in (0, 1)]
    return spark.createDataFrame(pa.table(columns, names=["doc_id", column_name]))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in [*CLASHING_COLUMNS, "odd.name"]}
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.collect()}
