import random
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adstrata.functions.numbers import format_rate
from adstrata.functions.times import (
    HOUR,
    TEN_MINUTES,
    floor_time,
    timestamp_literal,
    next_bucket_start,
    seconds_between,
)
from adstrata.functions.urls import extract_page, extract_section
from adstrata.operators.parsing import overlong_events, parse_events, storable_events
from adstrata.schemas import AD_EVENTS, EVENT_FIELDS
from tests.builders import DEFAULT_EVENT, make_df, make_message, make_payload

NULL_EVENT = dict.fromkeys(EVENT_FIELDS)


def parse(spark, payloads, parser=parse_events) -> list[dict]:
    messages_df = make_df(
        spark,
        AD_EVENTS,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )
    return (
        parser(messages_df, ["msg_offset"])
        .orderBy("msg_offset")
        .drop("msg_offset")
        .toArrow()
        .to_pylist()
    )


def test_valid_message_parses_into_nine_typed_fields(spark):
    assert parse(spark, [make_payload(campaign="3 9")]) == [DEFAULT_EVENT]


def test_missing_fields_are_null_and_extra_fields_are_ignored(spark):
    assert parse(
        spark, [None, b"", b"7\tClick", b"7\t", make_payload() + b"\textra"]
    ) == [
        NULL_EVENT,
        NULL_EVENT,
        {**NULL_EVENT, "user_id": 7, "event_name": "Click"},
        {**NULL_EVENT, "user_id": 7, "event_name": ""},
        DEFAULT_EVENT,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_parsing_is_lenient_regardless_of_ansi_mode(spark, ansi):
    user_id_cases = {
        "+3": 3,
        " 3 ": 3,
        "\r3\n": 3,
        "-3.9": -3,
        "-.5": 0,
        "0" * 30 + "7": 7,
        str(-(2**63)): -(2**63),
    }
    user_id_cases |= dict.fromkeys(
        [
            "",
            " ",
            "abc",
            "1e3",
            "3 4",
            "- 3",
            "1.2.3",
            str(2**63),
            "\x003",
            "\xa03",
            "٣",
        ]
    )
    campaign_cases = {
        "3 9": 3,
        "7.": 7,
        ".": 0,
        ".5": 0,
        "1.5 2": 1,
        str(2**31 - 1): 2**31 - 1,
    }
    campaign_cases |= dict.fromkeys([" 3", "+", "x", "", "1,2", str(2**31)])
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert [
        row["user_id"]
        for row in parse(
            session, [make_payload(user_id=text) for text in user_id_cases]
        )
    ] == [*user_id_cases.values()]
    rows = parse(session, [make_payload(campaign=text) for text in campaign_cases])
    assert [row["campaign"] for row in rows] == [*campaign_cases.values()]


def test_invalid_utf8_is_replaced_as_unicode_recommends(spark):
    # Fuzz with random sequences of bytes at the boundaries of the UTF-8 byte ranges.
    boundary_bytes = (
        b"A\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xdf\xe0\xe1\xed\xef\xf0\xf1\xf4\xf5\xff"
    )
    rng = random.Random(0)
    fuzzed_values = [
        bytes(rng.choices(boundary_bytes, k=rng.randrange(7))) for _ in range(5_000)
    ]
    rows = parse(spark, [b"1\t" + value + b"\tAcme" for value in fuzzed_values])
    assert [row["event_name"] for row in rows] == [
        value.decode(errors="replace") for value in fuzzed_values
    ]
    assert {row["advertiser"] for row in rows} == {"Acme"}


def test_length_limit_counts_code_points_of_text_fields_only(spark):
    long_extra_field = make_payload() + b"\t" + b"x" * 300
    within_limit = [
        make_payload(advertiser="\U0001f331" * 255),
        make_payload(campaign="3" + " 1" * 200),
        long_extra_field,
    ]
    too_long = [make_payload(country="x" * 256), b"\t" + b" " * 256]
    assert parse(spark, within_limit + too_long, storable_events) == parse(
        spark, within_limit
    )
    assert parse(spark, within_limit + too_long, overlong_events) == parse(
        spark, too_long
    )


def test_format_rate_uses_shortest_round_trip_representation(spark):
    rng = random.Random(0)
    rates = [
        0.0,
        1.0,
        10.0,
        5e-4,
        1e-4,
        1 / 3,
        1.2e-5,
        5e-6,
        *[2.0**-power for power in range(45)],
    ]
    rates += [
        int(10 ** rng.uniform(0, 9)) / int(10 ** rng.uniform(0, 12))
        for _ in range(5_000)
    ]
    formatted_df = spark.createDataFrame(pa.table({"rate": [*rates, None]})).select(
        "rate", format_rate(F.col("rate"))
    )
    assert dict(formatted_df.collect()) == {
        None: None,
        **{rate: repr(rate).removesuffix(".0") for rate in rates},
    }


def test_time_functions_ignore_session_timezone_dst(spark):
    dst_gap_ts = timestamp_literal(datetime(2025, 3, 9, 2, 39, 59, 999_999))
    pre_epoch_ts = timestamp_literal(datetime(1969, 12, 31, 23, 59, 59, 5))
    df = spark.range(1).select(
        floor_time(dst_gap_ts, TEN_MINUTES).cast("string"),
        floor_time(pre_epoch_ts, HOUR).cast("string"),
        next_bucket_start(timestamp_literal(datetime(2025, 3, 9, 1)), HOUR).cast(
            "string"
        ),
        seconds_between(timestamp_literal(datetime(2025, 3, 9, 4)), dst_gap_ts),
    )
    assert df.first() == (
        "2025-03-09 02:30:00",
        "1969-12-31 23:00:00",
        "2025-03-09 02:00:00",
        -4800.000001,
    )


@pytest.mark.parametrize(
    ("url", "page", "section"),
    [
        ("/a/b/?x#y", "/a/b/", "a"),
        ("/a#y?x/", "/a", "a#y?x"),
        ("//b", "//b", ""),
        ("/a", "/a", None),
        ("?/a/", "", None),
    ],
)
def test_extracts_page_and_section_from_url(spark, url, page, section):
    assert spark.range(1).select(
        extract_page(F.lit(url)), extract_section(F.lit(url))
    ).first() == (page, section)
