"""Deduplicate passages across a corpus using sliding windows of consecutive lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.llm.tables import DOCUMENTS
from adstrata.operators.joins import join_summary
from adstrata.session import materialize
from adstrata.sources.snapshot import read_table

WINDOW_LINES = 3
_WHITESPACE = " \t\r"


def find_repeated_spans(docs: DataFrame, window_size: int = WINDOW_LINES) -> DataFrame:
    """Return the `document` key and duplicate line `spans` of each document that repeats an earlier window.

    A window is `window_size` consecutive non-blank lines, compared by a 128-bit hash of the trimmed lines.
    Its first occurrence is the one with the smallest `doc_id`, then the smallest line number.
    A span runs from line `first` to line `last` (zero-based, inclusive). Overlapping or adjacent windows are merged.

    Hashes are shuffled instead of text. For skewed windows, partial aggregation keeps only the first occurrence
    per task, and adaptive query execution splits the skewed join back to the other occurrences.
    """
    occurrences = materialize(_hash_line_windows(docs, window_size))
    position = F.struct("document", "first")
    window_stats = occurrences.groupBy("hash", "check").agg(
        F.min(position).alias("earliest"), F.count("*").alias("seen")
    )
    repeated = join_summary(
        occurrences, window_stats.filter("seen > 1").drop("seen"), ["hash", "check"]
    )
    line_ranges = F.sort_array(F.collect_set(F.struct("first", "last"))).alias(
        "covered"
    )
    duplicates = (
        repeated.filter(position != F.col("earliest"))
        .groupBy("document")
        .agg(line_ranges)
    )
    return duplicates.select("document", _merge_spans(F.col("covered")).alias("spans"))


def remove_repeated_lines(
    docs: DataFrame, window_size: int = WINDOW_LINES
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans` from `text`, adding `removed_spans` and `removed_lines`.

    Every row is returned and all other lines are preserved byte for byte, so null texts, empty texts and texts
    shorter than a window are unchanged. Texts are not truncated. Rows with the same `doc_id` and `text` count as
    one document and get the same result; null ids sort first. Other columns pass through unless they share a name
    with one of the two new columns.
    """
    keyed = docs.select(_document_key().alias("document"), F.struct("*").alias("row"))
    joined = keyed.join(
        find_repeated_spans(docs, window_size).hint("rebalance"), "document", "left"
    )
    spans, text = F.col("spans"), F.col("row.text")
    with_lines = joined.withColumn(
        "lines", F.when(spans.isNotNull(), F.split(text, "\n"))
    )
    removed_spans = F.coalesce(spans, F.array())
    line_count = F.aggregate(
        removed_spans,
        F.lit(0),
        lambda acc, span: acc + span["last"] - span["first"] + 1,
    )
    row = (
        F.col("row")
        .withField(
            "text",
            F.when(spans.isNull(), text).otherwise(
                _text_outside_spans(F.col("lines"), spans)
            ),
        )
        .withField("removed_spans", removed_spans)
        .withField("removed_lines", line_count)
    )
    return with_lines.select(F.inline(F.array(row)))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every document, removing runs of three or more lines that occur earlier in the corpus."""
    cleaned = remove_repeated_lines(
        read_table(spark, sf_dir, DOCUMENTS).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "text",
        "removed_lines",
        F.size("removed_spans").alias("removed_spans"),
    )


def _document_key() -> Column:
    """Build a composite key that distinguishes different texts with the same `doc_id`."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("version"))


def _hash_line_windows(docs: DataFrame, window_size: int) -> DataFrame:
    """Return one row per window: `document`, the 64-bit hashes `hash` and `check`, and its `first` and `last` line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        hash_parts = F.xxhash64(line).alias("hash"), F.xxhash64(F.lit(1), line).alias(
            "check"
        )
        return F.when(line != "", F.struct(line_number.alias("number"), *hash_parts))

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITESPACE))
    )
    non_blank = F.filter(F.transform(trimmed, hash_line), lambda line: line.isNotNull())
    # The explode stops the optimizer from inlining the split and hash expressions into every use of `lines`.
    lines = docs.select(
        _document_key().alias("document"), F.explode(F.array(non_blank)).alias("lines")
    )

    def hash_window(start: Column) -> Column:
        window_lines = [F.col("lines")[start + offset] for offset in range(window_size)]
        hash_parts = [
            F.xxhash64(*[line[field] for line in window_lines]).alias(field)
            for field in ("hash", "check")
        ]
        return F.struct(
            *hash_parts,
            window_lines[0]["number"].alias("first"),
            window_lines[-1]["number"].alias("last")
        )

    starts = F.when(
        F.size("lines") >= window_size,
        F.sequence(F.lit(0), F.size("lines") - window_size),
    )
    return lines.select("document", F.inline(F.transform(starts, hash_window)))


def _merge_spans(windows: Column) -> Column:
    """Merge sorted windows into disjoint spans. Windows have a fixed size, so their ends are also sorted."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(right["first"] > left["last"] + 1, F.lit(True))

    start_windows = F.filter(
        windows, lambda span, index: has_gap(F.get(windows, index - 1), span)
    )
    end_windows = F.filter(
        windows, lambda span, index: has_gap(span, F.get(windows, index + 1))
    )
    return F.zip_with(
        start_windows,
        end_windows,
        lambda start, end: start.withField("last", end["last"]),
    )


def _text_outside_spans(lines: Column, spans: Column) -> Column:
    """Rebuild the text from the lines not covered by any span."""
    starts = F.array_prepend(F.transform(spans, lambda span: span["last"] + 1), 0)
    stops = F.array_append(spans["first"], F.size(lines))
    segments = F.zip_with(
        starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
    )
    return F.array_join(F.flatten(segments), "\n")
