"""Parse raw messages into typed events. Parsing never fails: unparseable values become null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.numbers import try_parse_integer
from adstrata.functions.quality import exceeds_length_limit
from adstrata.schemas import AD_EVENTS, EVENT_FIELDS, MESSAGE_KEY, TEXT_FIELDS
from adstrata.sources.snapshot import read_table
from adstrata.vocabulary import TEXT_LIMIT


def split_fields(messages: DataFrame) -> DataFrame:
    """Split `msg_value` on tabs into a `fields` array, replacing malformed UTF-8 with U+FFFD."""
    fields = F.split(F.make_valid_utf8(F.col("msg_value").cast("string")), "\t")
    # The explode stops Spark from inlining the split into every downstream filter and re-evaluating it each time.
    return messages.withColumn("fields", F.explode(F.array(fields)))


def raw_field(name: str) -> Column:
    """Return a field of a split message as a raw string, or null if the message has too few fields."""
    return F.get("fields", list(EVENT_FIELDS).index(name))


def typed_field(name: str) -> Column:
    """Parse a field of a split message to its declared type. If several campaigns are listed, keep the first."""
    raw_value = raw_field(name)
    if name in TEXT_FIELDS:
        return raw_value
    if name == "campaign":
        raw_value = F.substring_index(raw_value, " ", 1)
    return try_parse_integer(raw_value, EVENT_FIELDS[name])


def parse_events(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse batch or streaming messages into the nine event fields, passing through the `keep` columns."""
    return split_fields(messages).select(
        *keep, *[typed_field(name).alias(name) for name in EVENT_FIELDS]
    )


def storable_events(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the parsed events whose text fields are all within bronze's length limit."""
    return parse_events(messages, keep).filter(~exceeds_length_limit(TEXT_FIELDS))


def overlong_events(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the parsed events with a text field over the length limit. Short messages are skipped before parsing."""
    long_messages = messages.filter(F.length("msg_value") > TEXT_LIMIT)
    return parse_events(long_messages, keep).filter(exceeds_length_limit(TEXT_FIELDS))


def parse_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse every message on the topic into nine typed fields, with its partition and offset.

    Returns one row per delivery, including duplicates. Text fields are kept as sent, regardless of length.
    Missing fields are null, and fields after the ninth are ignored. `user_id` and `campaign` are truncated to
    integers, and are null if non-numeric or out of range.
    """
    return parse_events(read_table(spark, sf_dir, AD_EVENTS), MESSAGE_KEY)
