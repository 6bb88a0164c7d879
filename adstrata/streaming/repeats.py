"""Streaming deduplication of broker redeliveries and producer retries."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.operators.parsing import parse_events
from adstrata.schemas import AD_EVENTS, EVENT_FIELDS, Table
from adstrata.sources.snapshot import create_temp_warehouse, stream_table
from adstrata.streaming.job import StreamJob

UNIQUE_EVENTS = Table("unique_events", {"msg_time": "timestamp_ntz", **EVENT_FIELDS})


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate a stream on `msg_time` and `msg_value`, emitting each message in the batch where it first arrives.

    The state store holds each event's timestamp and SHA-256 digest instead of its payload. A null payload has
    a null digest, so it stays distinct from an empty payload.
    """

    # Deduplicate map-side first: `dropDuplicates` shuffles every duplicate, so a retry storm would hit a single task.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    deliveries = messages.select("msg_time", "msg_value")
    locally_deduplicated = deliveries.mapInArrow(deduplicate_batches, deliveries.schema)
    with_digest = locally_deduplicated.withColumn(
        "digest", F.unhex(F.sha2("msg_value", 256))
    )
    return with_digest.dropDuplicates(["msg_time", "digest"]).drop("digest")


def drop_repeats_job(messages: DataFrame) -> StreamJob:
    """Build a job that appends each event once, dropping byte-identical duplicates however late they arrive."""
    events = parse_events(deduplicate_messages(messages), ["msg_time"])
    return StreamJob(
        UNIQUE_EVENTS.name,
        events,
        lambda tx, batch: tx.append(UNIQUE_EVENTS, batch.rows),
    )


def stream_drop_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the topic's events with redeliveries and producer retries removed.

    Messages are duplicates if their timestamp and payload bytes match, regardless of key, partition and
    offset. Each event is returned once, with `msg_time` and its nine fields.
    """
    job = drop_repeats_job(stream_table(spark, sf_dir, AD_EVENTS))
    return job.drain(create_temp_warehouse(spark)).read(UNIQUE_EVENTS)
