"""Tests for chat layout detection and formatting. All records and chat turns are synthetic."""

import hashlib
import json
import random
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adstrata.llm.chat import (
    format_records,
    format_turns,
    group_turns,
    compute_round_trip_digests,
    extract_loss_text,
    parse_turns,
)
from adstrata.llm.layouts import (
    LAYOUTS,
    Layout,
    FixedRoleRule,
    extract_canonical_turns,
    get_field_paths,
)
from adstrata.llm.tables import CONVERSATIONS
from tests.llm.corpus import with_clashing_columns

SAMPLE_TURNS = [("user", "Hi"), ("assistant", "Hello")]
RECORDS = {
    "messages": {
        "messages": [
            {"role": "user", "content": [{"text": "H"}, "i"]},
            {"content": "Hello", "role": "assistant"},
        ]
    },
    "speakers": {
        "conversations": [
            {"from": "human", "value": "Hi"},
            {"from": "gpt", "value": "Hello"},
        ],
        "id": 3,
    },
    "parts": {
        "contents": [
            {"role": "user", "parts": [{"text": "Hi"}]},
            {"role": "model", "parts": [{"text": "Hello"}]},
        ]
    },
    "exchanges": {"history": [{"prompt": "Hi", "response": "Hello"}]},
    "instruction": {"instruction": "Hi", "input": "", "output": "Hello"},
    "context": {"instruction": "Hi", "context": None, "response": "Hello"},
    "completion": {"prompt": "Hi", "completion": "Hello", "meta": {"source": "test"}},
    "question": {"question": "Hi", "answer": "Hello", "system": ""},
}


def make_records_df(spark, records: list):
    texts = [
        record if record is None or isinstance(record, str) else json.dumps(record)
        for record in records
    ]
    columns = {
        "number": pa.array(range(len(texts)), pa.int64()),
        "record": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def as_messages(turns: list[tuple]) -> dict:
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def round_trip(spark, records: list) -> list:
    text = F.col("formatted")
    spans = F.col("loss_spans")
    parsed_columns = {
        "read": parse_turns(text),
        "learnt": extract_loss_text(text, spans),
    }
    return (
        format_records(make_records_df(spark, records))
        .withColumns(parsed_columns)
        .orderBy("number")
        .collect()
    )


def test_all_layouts_produce_same_turns(spark):
    rows = round_trip(spark, list(RECORDS.values()))
    assert (
        [row["layout"] for row in rows]
        == list(RECORDS)
        == [layout.name for layout in LAYOUTS]
    )
    assert len({row["fingerprint"] for row in rows}) == len(RECORDS)
    for row in rows:
        assert (row["turns"], row["loss_spans"]) == (SAMPLE_TURNS, [(35, 40)])
        assert row["formatted"] == "### user: Hi</turn>\n### assistant: Hello</turn>\n"


def test_fingerprint_depends_only_on_field_paths(spark):
    assert get_field_paths({"a": [{"b": 1}, {"c": {"d": None}}]}) == {
        "a",
        "a[].b",
        "a[].c",
        "a[].c.d",
    }
    records = [
        {"a": [{"b": 1}], "c": 2},
        {"c": None, "a": [{"b": "x"}, {"b": 2}]},
        {"a": {"b": 1}, "c": 2},
    ]
    rows = round_trip(spark, records)
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"] != rows[2]["fingerprint"]


def test_supports_optional_fields_and_custom_layouts(spark):
    custom_layout = Layout(
        "ticket",
        (
            FixedRoleRule("user", "ticket.body"),
            FixedRoleRule("assistant", "replies[].text"),
        ),
    )
    records = [
        {"system": "Be brief", "instruction": "Add", "input": "1 and 2", "output": 3},
        {"ticket": {"body": "Hi"}, "replies": [{"text": "Hel"}, {"text": "lo"}]},
    ]
    rows = (
        extract_canonical_turns(
            make_records_df(spark, records), [*LAYOUTS, custom_layout]
        )
        .orderBy("number")
        .collect()
    )
    assert rows[0]["turns"] == [
        ("system", "Be brief"),
        ("user", "Add\n\n1 and 2"),
        ("assistant", "3"),
    ]
    assert rows[1]["turns"] == SAMPLE_TURNS


def test_control_strings_in_roles_and_texts_survive_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "#",
        "###",
        "### assistant: ",
        "</turn>",
        "</turn>\n",
        "<\\/turn>",
        "</",
        "\\",
        ":",
        " ",
        "\n",
        "😀",
        "\0",
    ]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(4)
        ]
        for _ in range(400)
    ]
    for turns, row in zip(
        chats, round_trip(spark, list(map(as_messages, chats))), strict=True
    ):
        assert row["read"] == turns
        assert row["learnt"] == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert (
            row["formatted"].count("###")
            == row["formatted"].count("</turn>")
            == len(turns)
        )


def test_long_conversation_is_not_truncated(spark):
    turns = [*SAMPLE_TURNS * 3_000, ("assistant", "é#" * 400_000)]
    (row,) = round_trip(spark, [as_messages(turns)])
    assert (row["read"], row["learnt"]) == (turns, "Hello" * 3_000 + "é#" * 400_000)


def test_invalid_records_are_kept_with_null_outputs(spark):
    rows = round_trip(
        spark, [None, "", "{broken", "[" * 100_000, {"title": "no chat"}, "17"]
    )
    assert [row["fingerprint"] is None for row in rows] == [True] * 4 + [False] * 2
    assert {
        row[name]
        for row in rows
        for name in ("layout", "turns", "formatted", "read", "learnt")
    } == {None}


def test_null_roles_and_texts_become_empty_strings(spark):
    rows = round_trip(
        spark,
        [as_messages([(None, "who"), ("assistant", None), ("user", "\ud800")])] * 2,
    )
    assert [row["read"] for row in rows] == [
        [("", "who"), ("assistant", ""), ("user", "?")]
    ] * 2
    turns_df = spark.createDataFrame(
        [([],), ([(None, None)],)], "turns array<struct<role: string, text: string>>"
    )
    assert [row["formatted"] for row in format_turns(turns_df).collect()] == [
        "",
        "### : </turn>\n",
    ]


def test_group_turns_sorts_nulls_last_and_keeps_duplicates(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        *[(1, 0, None, None)] * 2,
    ]
    turns_df = spark.createDataFrame([*rows, (None, 0, "user", "x")], CONVERSATIONS.ddl)
    grouped_df = group_turns(with_clashing_columns(turns_df))
    assert grouped_df.collect() == [
        (1, 0, True, [("", ""), ("", ""), ("user", "a"), ("user", "b"), ("user", "z")])
    ]


@pytest.fixture(scope="module")
def turn_rows() -> list[tuple]:
    """Return sorted turn rows with tied turn indexes, skewed so that conversation 0 has a third of the rows."""
    rng = random.Random(1)
    turn_keys = [(0, n // 2) for n in range(4_000)] + [
        (1 + n // 8, n % 8) for n in range(8_000)
    ]
    texts = ["", "é###", "</turn>\\", "fine " * 30]
    return sorted(
        (*key, rng.choice(["user", "assistant"]), rng.choice(texts))
        for key in turn_keys
    )


def format_in_parts(spark, turn_rows: list[tuple], part_bytes: int):
    turns_df = spark.createDataFrame(
        random.Random(2).sample(turn_rows, len(turn_rows)), CONVERSATIONS.ddl
    )
    return format_turns(group_turns(turns_df, part_bytes))


def test_skewed_conversation_is_formatted_in_bounded_parts(spark, turn_rows):
    parts = (
        format_in_parts(spark, turn_rows, 4_096)
        .filter("conv_id = 0")
        .orderBy("part")
        .collect()
    )
    (unsplit,) = (
        format_in_parts(spark, turn_rows, 2**30).filter("conv_id = 0").collect()
    )
    assert max(len(part["formatted"]) for part in parts) < 4_096 * 1.1
    assert "".join(part["formatted"] for part in parts) == unsplit["formatted"]
    assert unsplit["turns"] == [row[2:] for row in turn_rows if row[0] == 0]


@pytest.mark.parametrize("part_bytes", [100, 500, 2**30])
def test_digests_are_independent_of_part_size(spark, turn_rows, part_bytes):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for conv_id, rows in groupby(turn_rows, itemgetter(0)):
        turns = [row[2:] for row in rows]
        serialized_turns = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                digest(serialized_turns),
                len(loss_text),
                digest(loss_text),
            )
        )
    digests = compute_round_trip_digests(
        format_in_parts(spark, turn_rows, part_bytes)
    ).drop("formatted_chars")
    assert sorted(digests.collect()) == expected


def test_preserves_extra_columns_and_handles_empty_input(spark):
    (row,) = format_records(
        with_clashing_columns(make_records_df(spark, [RECORDS["completion"]]))
    ).collect()
    assert (row["turns"], row["row"], row["odd.name"]) == (
        SAMPLE_TURNS,
        "extra",
        "extra",
    )
    assert round_trip(spark, []) == []
    assert compute_round_trip_digests(format_in_parts(spark, [], 100)).collect() == []
