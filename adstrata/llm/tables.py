"""Corpus table definitions and the column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.schemas import Table
from adstrata.sources.snapshot import read_table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})
EMBEDDINGS = Table("embeddings", {"vec_id": "bigint", "embedding": "array<double>"})
CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    limit_arrow_batches(spark)
    return read_table(spark, sf_dir, DOCUMENTS)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 4 MB, unless the session already sets a limit. Does not affect results.

    Each task holds several off-heap copies of a batch, which adds up to hundreds of MB at Spark's default size.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4000000")


def sanitized_text() -> Column:
    """Return the `text` column with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in `fold`, based on the CRC-32 of its `doc_id`. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def deterministic_uniform(salt: str) -> Column:
    """Hash `salt` and `doc_id` to a pseudo-random number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(salt), "doc_id"), 11) / 2**53
