r"""Format conversations as training text with a loss mask, and parse them back.

    ### user: What does \\ mean?</turn>
    ### assistant: It escapes #\#\# and <\/turn>.</turn>

Escaping inserts a backslash before each backslash, each `#` that follows another, and the slash in `</turn>`.
Neither delimiter can then appear inside a turn, and removing those backslashes restores the original text.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstrata.llm.batches import sizes_to_offsets, to_list_array
from adstrata.llm.layouts import LAYOUTS, Layout, extract_canonical_turns
from adstrata.operators.timeline import Timeline, total
from adstrata.session import materialize

TURN_START = "### "
ROLE_END = ": "
TURN_END = "</turn>\n"
LOSS_ROLES = ("assistant",)
PART_BYTES = 2**18

# Applied in this order. `##` is replaced twice because a single pass only finds non-overlapping matches.
_ESCAPES = [("\\", "\\\\"), ("##", "#\\#"), ("##", "#\\#"), ("</turn>", "<\\/turn>")]
_ROLE_ESCAPES = [*_ESCAPES, (ROLE_END, ":\\ ")]
_RENDERED_SCHEMA_DDL = (
    "struct<formatted: string, loss_spans: array<struct<start: long, stop: long>>>"
)
_DELIMITER_BYTES = len(TURN_START + ROLE_END + TURN_END)
_SIZE_COLUMNS = ["n_turns", "loss_chars", "formatted_chars"]
_DIGEST_COLUMNS = {"turns_sha256": "turns_text", "loss_sha256": "loss_text"}


def format_records(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON `record` with `extract_canonical_turns` and render it with `format_turns`."""
    return format_turns(extract_canonical_turns(records, layouts))


def format_turns(
    conversations: DataFrame, loss_roles: Sequence[str] = LOSS_ROLES
) -> DataFrame:
    """Render each row's `turns` as `formatted` text, and add the `loss_spans` that a model is trained on.

    Each span covers the text of one turn whose role is in `loss_roles`, as code point offsets [`start`, `stop`).
    A null role or text is treated as empty. Empty `turns` produce an empty string, and null `turns` produce nulls.
    Rows are rendered independently and never truncated. Other columns pass through, unless they share a name
    with one of the two output columns.
    """

    def render(turn_lists: pa.Array) -> pa.Array:
        turns = turn_lists.flatten()
        turn_counts = turn_lists.value_lengths().fill_null(0).to_numpy()
        roles, texts = (
            turns.field(name).cast(pa.string()).fill_null("")
            for name in ("role", "text")
        )
        texts = _escape(texts, _ESCAPES)
        offsets = sizes_to_offsets(turn_counts)
        lines = pc.binary_join_element_wise(
            TURN_START, _escape(roles, _ROLE_ESCAPES), ROLE_END, texts, TURN_END, ""
        )
        line_offsets = sizes_to_offsets(pc.utf8_length(lines).to_numpy())
        stops = (
            line_offsets[1:]
            - np.repeat(line_offsets[offsets[:-1]], turn_counts)
            - len(TURN_END)
        )
        spans = pa.StructArray.from_arrays(
            [stops - pc.utf8_length(texts).to_numpy(), stops], ["start", "stop"]
        )
        is_loss_turn = pc.is_in(roles, pa.array(loss_roles, pa.string())).to_numpy(
            zero_copy_only=False
        )
        loss_spans = to_list_array(
            spans.filter(is_loss_turn), sizes_to_offsets(is_loss_turn)[offsets]
        )
        fields = pc.binary_join(to_list_array(lines, offsets), ""), loss_spans
        return pa.StructArray.from_arrays(
            fields, ["formatted", "loss_spans"], mask=turn_lists.is_null()
        )

    rendered = F.arrow_udf(render, _RENDERED_SCHEMA_DDL)("turns")
    return conversations.withColumns(
        {name: rendered[name] for name in ("formatted", "loss_spans")}
    )


def group_turns(turns_df: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Group materialized rows of one turn each into one row per `conv_id` and `part`, with `turns` ordered by `turn`.

    A conversation smaller than `part_bytes` becomes a single row flagged as `whole`. A longer one is split at turn
    boundaries into parts of about that size, which are distributed across tasks. Concatenating their formatted
    texts in `part` order gives the formatted conversation.

    A null `turn` sorts last, and ties are broken by role, then text. A null role or text is treated as empty,
    duplicate rows are kept as repeated turns, and rows with a null `conv_id` are dropped.
    """
    order_columns = {"unnumbered": F.col("turn").isNull(), "turn": F.zeroifnull("turn")}
    content_columns = {
        name: F.make_valid_utf8(F.coalesce(name, F.lit("")))
        for name in ("role", "text")
    }
    normalized = (
        turns_df.dropna(subset="conv_id")
        .select("conv_id", "turn", *content_columns)
        .withColumns(order_columns | content_columns)
    )
    # Split skewed conversations on the order columns only, to keep text out of the broadcast range boundaries.
    timeline = replace(
        Timeline.of(normalized, ["conv_id"], list(order_columns)),
        order=[*order_columns, *content_columns],
    )
    turn_bytes = F.octet_length("role") + F.octet_length("text") + _DELIMITER_BYTES
    with_offsets = timeline.looking_back(before=total(turn_bytes)).rows.fillna(
        0, "before"
    )

    sorted_turns = F.sort_array(
        F.collect_list(F.struct(*order_columns, *content_columns))
    )
    return with_offsets.groupBy(
        "conv_id", F.floor(F.col("before") / part_bytes).alias("part")
    ).agg(
        (F.max(F.col("before") + turn_bytes) < part_bytes).alias("whole"),
        F.transform(sorted_turns, lambda turn: turn.dropFields(*order_columns)).alias(
            "turns"
        ),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of turns."""

    def parse_turn(line: Column) -> Column:
        header = F.substring_index(line, ROLE_END, 1)
        role = F.substr(header, F.lit(len(TURN_START) + 1))
        text = F.substr(line, F.length(header) + len(ROLE_END) + 1)
        return F.struct(_unescape(role).alias("role"), _unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""

    # Spark scans a string from the start to reach an offset, which would be quadratic for a long conversation.
    def extract_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist(), strict=True)
        loss_texts = [
            text and "".join(text[span["start"] : span["stop"]] for span in spans)
            for text, spans in rows
        ]
        return pa.array(loss_texts, pa.string())

    return _unescape(F.arrow_udf(extract_spans, "string")(formatted, loss_spans))


def compute_round_trip_digests(chats: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests from each conversation's formatted parts, for comparison with the source.

    A `whole` conversation is hashed without a shuffle. SHA-256 must be computed sequentially, so the parts of a long
    one are parsed in parallel and then streamed in order through a single task, which holds one batch at a time.
    """
    loss_text = extract_loss_text(F.col("formatted"), F.col("loss_spans"))
    parsed = chats.withColumns(
        {"turns": parse_turns(F.col("formatted")), "loss_text": loss_text}
    )
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    summaries = parsed.withColumn(
        "turns_text", F.array_join(serialized_turns, "")
    ).select(
        F.col("conv_id").cast("long"),
        "part",
        "whole",
        F.array_size("turns").cast("long").alias("n_turns"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        *[
            F.when(F.col("whole"), F.sha2(text_col, 256)).alias(digest_col)
            for digest_col, text_col in _DIGEST_COLUMNS.items()
        ],
        *[
            F.when(~F.col("whole"), F.col(text_col)).alias(text_col)
            for text_col in _DIGEST_COLUMNS.values()
        ],
    )
    parts = materialize(summaries)
    whole_digests = parts.filter("whole").select(
        "conv_id", *_SIZE_COLUMNS, *_DIGEST_COLUMNS
    )
    sorted_parts = (
        parts.filter("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    digests = whole_digests.union(
        sorted_parts.mapInArrow(_digest_parts, whole_digests.schema)
    )
    return digests.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
        "formatted_chars",
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each conversation's sizes and digests. The input must be sorted by `conv_id` and `part`."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        sizes, hashers = Counter(), {name: hashlib.sha256() for name in _DIGEST_COLUMNS}
        for part in parts:
            sizes.update({name: part[name] for name in _SIZE_COLUMNS})
            for name, text_col in _DIGEST_COLUMNS.items():
                hashers[name].update(part[text_col].encode())
        digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield pa.RecordBatch.from_pylist([{"conv_id": conv_id, **sizes, **digests}])


def _escape(texts: pa.Array, escapes: list[tuple[str, str]]) -> pa.Array:
    for pattern, replacement in escapes:
        texts = pc.replace_substring(texts, pattern, replacement)
    return texts


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(.)", "$1")
