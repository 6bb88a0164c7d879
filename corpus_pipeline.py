"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table folder. All stages except the
last preserve their input columns, including any extra ones. Empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.llm.jaccard import JaccardJoin
from adstrata.llm.lines import remove_repeated_lines
from adstrata.llm.mixing import fit_language_mixture
from adstrata.llm.packing import (
    assemble_sequences,
    pack_documents,
    with_checksums,
    load_word_vocabulary,
)
from adstrata.llm.tables import LABELS, limit_arrow_batches, read_documents
from adstrata.llm.toxicity import fit_on_training_fold
from adstrata.session import build_session, materialize
from adstrata.sources.snapshot import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Null and empty texts are kept, and duplicate rows are kept or dropped together."""
    limit_arrow_batches(spark)
    model, _ = fit_on_training_fold(docs, read_table(spark, sf_dir, LABELS))
    return model.without_toxic(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of three or more lines seen earlier in the corpus, and recompute `n_chars` for modified texts.

    Documents left with no words by the removal are dropped. Null and empty texts and duplicate rows are preserved.
    """
    cleaned = remove_repeated_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))
    )
    is_modified = F.col("removed_lines") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("rest.n_chars"))
    updated_columns = {"text": F.col("text"), "n_chars": n_chars}
    filtered_docs = cleaned.filter(~is_modified | F.col("text").rlike(r"\S"))
    return filtered_docs.select(
        *[
            updated_columns.get(name, F.col("rest")[name]).alias(name)
            for name in docs.columns
        ]
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near-duplicates.

    Rows with a null or empty text or a null ID never match and are kept. Rows that share an ID are deduplicated.
    """
    return JaccardJoin().deduplicate(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented languages to match the target weights. No document is upsampled.

    The language is detected from the text, so `lang` may be null. Texts without words add no tokens and are dropped.
    Duplicate rows are kept or dropped together.
    """
    return fit_language_mixture(docs, max_rate=1.0).sample(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences, returning one row per segment with its IDs. Null text counts as empty."""
    return with_checksums(pack_documents(docs, load_word_vocabulary()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared folder for the next stage to read."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(
        run(build_session("corpus pipeline"), args.tables)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
