"""Test data builders. All names, IDs and malformed payloads are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from adstrata.schemas import AD_EVENTS, EVENT_LAYERS, Table
from adstrata.sources.warehouse import Warehouse

DEFAULT_TIME = datetime(2025, 3, 20, 12)
DEFAULT_EVENT = {
    "user_id": 5_000_000_001,
    "event_name": "Impression",
    "advertiser": "Acme",
    "campaign": 3,
    "gender": "Female",
    "income": "100k+",
    "page_url": "/crafts/2021/05/vase/",
    "region": "Northshire",
    "country": "XA",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_payload(**fields) -> bytes:
    return "\t".join(
        str(value) for value in {**DEFAULT_EVENT, **fields}.values()
    ).encode()


def make_message(offset: int, value: bytes | None, **columns) -> dict:
    defaults = {
        "msg_partition": 0,
        "topic": "ad_events",
        "msg_time": DEFAULT_TIME,
        "msg_time_type": 0,
    }
    return {**defaults, "msg_offset": offset, "msg_value": value, **columns}


def bronze_row(row_id: int, **columns) -> dict:
    return {
        "id": row_id,
        **DEFAULT_EVENT,
        "ingestion_time": DEFAULT_TIME,
        "processed": False,
        **columns,
    }


def silver_row(row_id: int, **columns) -> dict:
    return {
        "id": row_id,
        **DEFAULT_EVENT,
        "location": "Northshire - XA",
        "cleaning_time": DEFAULT_TIME,
        "processed": False,
        **columns,
    }


def make_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
        ),
    )


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def append_rows(warehouse: Warehouse, table: Table, rows: list[dict]) -> None:
    with warehouse.transaction() as tx:
        tx.append(table, make_df(warehouse.spark, table, rows).coalesce(1))


def write_snapshot(folder: Path, **rows: list[dict]) -> str:
    folder.mkdir(exist_ok=True)
    for table in (AD_EVENTS, *EVENT_LAYERS):
        pq.write_table(
            make_arrow_table(table, rows.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def make_edge_case_tables(seed: int, size: int = 2_000) -> dict[str, list[dict]]:
    """Generate tables with nulls, ties, boundary values and unusual strings, with a third of the rows in one journey."""
    rng = random.Random(seed)
    bronze = [
        {
            "id": row_id,
            **_random_event(rng),
            "ingestion_time": _random_time(rng),
            "processed": rng.choice([True, False, None]),
        }
        for row_id in rng.sample(range(-10, 3 * size), size)
    ]
    for row in bronze[: size // 10]:
        row.update(DEFAULT_EVENT)
    tables = {
        "ad_events": _random_messages(rng, size),
        "bronze": bronze,
        "silver": [],
        "silver_nok": [],
    }
    historical_rows = [{"id": -100 - i, **_random_event(rng)} for i in range(size)]
    for row in bronze[::2] + historical_rows:
        is_rejected = (
            "unknown" in (row["gender"], row["income"]) or row["region"] == "undefined"
        )
        correct_table, wrong_table = (
            ("silver_nok", "silver") if is_rejected else ("silver", "silver_nok")
        )
        location_parts = [row["region"], row["country"]]
        for table_name in rng.choices(
            [[correct_table], [wrong_table], [correct_table, wrong_table]], [20, 1, 1]
        )[0]:
            location = (
                None
                if None in location_parts
                else (" - " if table_name == "silver" else "-").join(location_parts)
            )
            overrides = rng.choices(
                [{}, {"campaign": None}, {"location": row["region"]}], [30, 1, 1]
            )[0]
            metadata = {"cleaning_time": _random_time(rng), "processed": False}
            tables[table_name].append(
                {**row, "location": location, **metadata, **overrides}
            )
    return tables


_COMMON_AND_EDGE_VALUES = {
    "user_id": (range(1, 40), [None, 0, -7, 2**63 - 1]),
    "event_name": (
        ["Impression"] * 3 + ["Click"] * 2 + ["Downstream Conversion"],
        [None, "", "click", "Click "],
    ),
    "advertiser": (
        ["Acme", "Bolt", "Café", "Zed"],
        [
            None,
            "",
            " ",
            "Acme ",
            " ACME",
            "Café",
            "～",
            "\U0001f331",
            "\U0001f331" * 255,
            'a  "b',
            'A "b',
        ],
    ),
    "campaign": ([1, 2, 9, 10], [None, 0, -1, 2**31 - 1]),
    "gender": (
        ["Male", "Female"] * 4 + ["unknown"],
        [None, "", " Unknown ", "unKnown", "unknown\n"],
    ),
    "income": (
        ["25k and below", "25k - 50k", "50k - 75k", "75k - 99k", "100k+"],
        [None, "", "unknown", "UNKNOWN"],
    ),
    "page_url": (
        [f"/{section}/{page}/" for section in "abcdefghij" for page in (1, 2)],
        [None, "", "/", "//", "?q", "/a/1/?x=/#y", "/a/1/#y?x", "a/b/", "/\n/"],
    ),
    "region": (
        ["North", "South", "Mid-West"],
        [None, "", "undefined", " Undefined", "a - ", "a -", "r" * 250, "r" * 252],
    ),
    "country": (["XA", "XB"], [None, "", "-"]),
}
# The first timestamp falls in a daylight saving gap in the test session's time zone.
_DAYS = [
    datetime(2025, 3, 9, 2, 30),
    *[datetime(2025, 3, day) for day in (14, 16, 17, 22, 23, 24, 25, 30)],
]
_DELAYS = [
    timedelta(seconds=seconds) for seconds in (0, 0, 0, 60, 600, 1800, 3600, 5400)
]
_EDGE_CASE_NUMBERS = [
    "",
    " 7",
    "7 ",
    "+7",
    "-0",
    "7.9",
    ".5",
    ".",
    "+",
    "1e3",
    "x",
    "9" * 20,
    "2147483648",
    "\x007",
    "٧",
]


def _random_event(rng: random.Random) -> dict:
    event = {
        name: rng.choice(edge_cases if rng.random() < 0.12 else common)
        for name, (common, edge_cases) in _COMMON_AND_EDGE_VALUES.items()
    }
    return (
        {**event, "user_id": 1, "advertiser": "Acme"} if rng.random() < 1 / 3 else event
    )


def _random_time(rng: random.Random, null_rate: float = 0.04) -> datetime | None:
    if rng.random() < null_rate:
        return None
    return (
        rng.choice(_DAYS)
        + rng.choice(_DELAYS)
        + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
    )


def _random_messages(rng: random.Random, size: int) -> list[dict]:
    messages = []
    for offset in rng.sample(range(2**32 - size, 2**32 + size // 2), size):
        partition = rng.choice([0, 0, 1, 7])
        if messages and rng.random() < 0.1:
            messages.append(
                {
                    **rng.choice(messages),
                    "msg_offset": offset,
                    "msg_partition": partition,
                }
            )
        else:
            messages.append(
                make_message(
                    offset,
                    _random_payload(rng),
                    msg_partition=partition,
                    msg_time=_random_time(rng, 0),
                )
            )
    deliveries = messages + rng.choices(messages, k=size // 10)
    rng.shuffle(deliveries)
    return deliveries


def _random_payload(rng: random.Random) -> bytes | None:
    event = _random_event(rng)
    campaigns = [
        event["campaign"],
        *rng.choices([1, 2, "", "x", "02"], k=rng.randrange(3)),
    ]
    payload = make_payload(**{**event, "campaign": " ".join(map(str, campaigns))})
    if rng.random() < 0.8:
        return payload
    split_index = rng.randrange(len(payload))
    return rng.choice(
        [
            None,
            b"",
            payload[:split_index],
            payload + rng.choice([b"\t", b"\textra" * 60, b"\r\n"]),
            payload[:split_index]
            + rng.choice([b"\xff\xfe", b"\xe2\x82", b"\xed\xa0\x80", b"\xc0\xaf"])
            + payload[split_index:],
            make_payload(
                **{
                    **event,
                    rng.choice(["user_id", "campaign"]): rng.choice(_EDGE_CASE_NUMBERS),
                }
            ),
            make_payload(
                **{**event, rng.choice(list(event)): "é" * rng.choice([255, 256])}
            ),
        ]
    )
