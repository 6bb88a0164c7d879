"""Kafka source for the ad-event topic. Requires the `spark-sql-kafka-0-10` connector on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.times import timestamp_literal


@dataclass(frozen=True)
class Subscription:
    """Connection settings and read limits for a Kafka topic.

    `records_per_batch` splits a large backlog across micro-batches, and `records_per_task` splits a
    hot partition across tasks. `client_settings` are passed to the Kafka consumer, for example for TLS.
    """

    servers: str
    topic: str = "ad_events"
    group_id: str | None = None
    starting_offsets: str = "earliest"
    records_per_batch: int = 500_000_000
    records_per_task: int = 1_000_000
    client_settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        """Build the options for Spark's Kafka source, which ignores consumer settings without the `kafka.` prefix."""
        consumer_settings = {**self.client_settings, "bootstrap.servers": self.servers}
        if self.group_id:
            consumer_settings["group.id"] = self.group_id
        return {
            **{f"kafka.{key}": value for key, value in consumer_settings.items()},
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            "maxOffsetsPerTrigger": str(self.records_per_batch),
            "maxRecordsPerPartition": str(self.records_per_task),
        }


def subscribe(spark: SparkSession, subscription: Subscription) -> DataFrame:
    """Read the topic as a streaming DataFrame with the `ad_events` schema."""
    return to_messages(
        spark.readStream.format("kafka").options(**subscription.options()).load()
    )


def to_messages(records: DataFrame) -> DataFrame:
    """Map Kafka records to the `ad_events` schema, converting timestamps to `timestamp_ntz` in UTC."""
    since_epoch = F.unix_micros("timestamp") * F.lit(timedelta(microseconds=1))
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        (timestamp_literal(date(1970, 1, 1)) + since_epoch).alias("msg_time"),
        F.col("timestampType").alias("msg_time_type"),
    )
