"""Raw topic audits: parse errors, validation failures and message delivery health."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.counters import row_count
from adstrata.functions.numbers import safe_divide
from adstrata.functions.quality import exceeds_length_limit, is_rejected
from adstrata.functions.times import TEN_MINUTES, seconds_between
from adstrata.operators.parsing import (
    overlong_events,
    raw_field,
    split_fields,
    typed_field,
)
from adstrata.operators.timeline import Timeline, running_max
from adstrata.schemas import AD_EVENTS, EVENT_FIELDS, MESSAGE_KEY, TEXT_FIELDS
from adstrata.session import materialize
from adstrata.sources.snapshot import read_table
from adstrata.vocabulary import TEXT_LIMIT


def find_oversized_fields(raw_messages: DataFrame) -> DataFrame:
    """Return one row per message and text field over the length limit, with its length in code points."""
    length_columns = [F.length(name).alias(name) for name in TEXT_FIELDS]
    field_lengths = overlong_events(raw_messages, MESSAGE_KEY).select(
        *MESSAGE_KEY, *length_columns
    )
    unpivoted = field_lengths.unpivot(
        MESSAGE_KEY, TEXT_FIELDS, "field_name", "char_count"
    )
    return unpivoted.filter(F.col("char_count") > TEXT_LIMIT).distinct()


def find_message_errors(raw_messages: DataFrame) -> DataFrame:
    """Return one row per message and error that permissive parsing silently ignores."""
    error_type = F.explode(
        F.array(
            *[
                F.when(condition, name)
                for name, condition in _build_error_conditions().items()
            ]
        )
    ).alias("fault")
    with_errors = split_fields(raw_messages).select(
        *MESSAGE_KEY, error_type, F.array_size("fields").alias("field_count")
    )
    return with_errors.dropna(subset="fault").distinct()


def summarize_sender_errors(raw_messages: DataFrame) -> DataFrame:
    """Count total, malformed, oversized and rejected deliveries per sender, with first and last send times."""
    parsed = split_fields(raw_messages).withColumns(
        {name: raw_field(name) for name in TEXT_FIELDS}
    )
    key = F.col("msg_key").cast("string")
    is_hex = F.is_valid_utf8(key).eqNullSafe(False)
    is_malformed = reduce(or_, _build_error_conditions().values()).eqNullSafe(True)
    is_oversized = exceeds_length_limit(TEXT_FIELDS)
    return parsed.groupBy(
        F.when(is_hex, F.hex(key)).otherwise(key).alias("sender"),
        is_hex.alias("is_hex"),
    ).agg(
        row_count("delivery_count"),
        F.count_if(is_malformed).alias("malformed_count"),
        F.count_if(is_oversized).alias("overlong_count"),
        F.count_if(is_rejected()).alias("rejected_count"),
        safe_divide(
            F.count_if(~(is_malformed | is_oversized | is_rejected())), F.count("*")
        ).alias("sound_share"),
        F.min("msg_time").alias("first_sent"),
        F.max("msg_time").alias("last_sent"),
    )


def summarize_partition_health(raw_messages: DataFrame) -> DataFrame:
    """Summarize redeliveries, offset gaps and out-of-order messages per topic partition."""
    offset = F.col("msg_offset")
    timestamp = F.col("msg_time")
    messages = materialize(
        raw_messages.groupBy(*MESSAGE_KEY, "msg_time").agg(row_count("deliveries"))
    )
    timeline = Timeline.of(messages, ["msg_partition"], ["msg_offset"])
    with_previous = timeline.looking_back(
        previous_offset=running_max(offset), newest_time=running_max(timestamp)
    ).rows

    gap_size = F.coalesce(offset - F.col("previous_offset") - 1, F.lit(0))
    lateness = F.greatest(seconds_between(timestamp, F.col("newest_time")), F.lit(0.0))
    return with_previous.groupBy("msg_partition").agg(
        row_count("message_count"),
        F.sum(F.col("deliveries") - 1).alias("redelivered_count"),
        F.min(offset).alias("first_offset"),
        F.max(offset).alias("last_offset"),
        F.sum(gap_size).alias("missing_count"),
        F.count_if(gap_size > 0).alias("gap_count"),
        F.count_if(lateness > TEN_MINUTES.total_seconds()).alias("late_count"),
        F.max(lateness).alias("max_late_seconds"),
    )


def overlong_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the message fields that exceed the layers' 255-character limit.

    These fields cause a message to be quarantined. Returns one row per message and text field, with its length
    in code points. Redelivered messages are deduplicated.
    """
    return find_oversized_fields(read_table(spark, sf_dir, AD_EVENTS))


def malformed_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the malformed messages that permissive parsing accepts, with the error type.

    Returns one row per message and `fault`: `null_value`, `bad_utf8`, `too_few_fields`, `too_many_fields`,
    `bad_user_id` or `bad_campaign`. These messages still reach bronze, with nulls or replacement characters,
    so the errors would otherwise go unnoticed. Redelivered messages are deduplicated.
    """
    return find_message_errors(read_table(spark, sf_dir, AD_EVENTS))


def topic_delivery_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count redelivered, missing and late messages per topic partition.

    `missing_count` is the number of missing offsets between the first and last, and `gap_count` is the number of
    contiguous missing ranges. Lateness is how far a message's timestamp lags the latest timestamp at any lower
    offset; `late_count` counts messages more than ten minutes late.
    """
    return summarize_partition_health(read_table(spark, sf_dir, AD_EVENTS))


def sender_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each sender's malformed, oversized and rejected message counts, and when it was last active.

    Returns one row per message key, as text or, if `is_hex`, in hexadecimal. `sound_share` is the fraction of
    the sender's deliveries that pass all three checks.
    """
    return summarize_sender_errors(read_table(spark, sf_dir, AD_EVENTS))


def _build_error_conditions() -> dict[str, Column]:
    """Map each error type to the condition that detects it in the output of `split_fields`."""
    payload = F.col("msg_value")
    field_count = F.array_size("fields")
    return {
        "null_value": payload.isNull(),
        "bad_utf8": ~F.is_valid_utf8(payload.cast("string")),
        "too_few_fields": field_count < len(EVENT_FIELDS),
        "too_many_fields": field_count > len(EVENT_FIELDS),
        "bad_user_id": raw_field("user_id").isNotNull()
        & typed_field("user_id").isNull(),
        "bad_campaign": raw_field("campaign").isNotNull()
        & typed_field("campaign").isNull(),
    }
