"""The full pipeline as a long-running service: continuous ingestion with scheduled routing and refreshes."""

import logging
import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adstrata.functions.times import DAY, HOUR, TEN_MINUTES
from adstrata.operators.gold import from_stored
from adstrata.plans.housekeeping import compact_main_tables
from adstrata.plans.layers import create_layers
from adstrata.plans.refresh import refresh_incrementally
from adstrata.plans.route import route
from adstrata.schemas import AD_EVENTS, EVENT_LAYERS, GOLD
from adstrata.sources.snapshot import stream_table, create_working_copy
from adstrata.sources.warehouse import Warehouse
from adstrata.streaming.ingest import ingest_job

logger = logging.getLogger(__name__)

MAX_FAILED_RUNS = 6


def serve(
    warehouse: Warehouse,
    ingest_query: StreamingQuery,
    route_every: timedelta = TEN_MINUTES,
    refresh_every: timedelta = HOUR,
    after_refresh: Callable[[Warehouse], None] | None = None,
    compact_every: timedelta = DAY,
) -> None:
    """Keep the silver and gold layers up to date while `ingest_query` is active.

    Routing and refresh run at startup and then at wall-clock multiples of their intervals. When both are
    due, routing runs first so that gold includes its rows. If the stream ends, both run once more; if it
    fails, its error is raised. The `after_refresh` callback can export gold, for example to a database.
    Small appends are compacted once per `compact_every` to keep the folder count low.

    A failed run is logged and retried on the next run, so ingestion survives a transient outage.
    After `MAX_FAILED_RUNS` consecutive failures, the service stops and raises the last error.
    """

    def refresh_and_publish() -> None:
        refresh_incrementally(warehouse)
        if after_refresh:
            after_refresh(warehouse)

    def get_current_period(interval: timedelta) -> float:
        return time.time() // interval.total_seconds()

    last_refresh_period = None
    last_compaction_period = get_current_period(compact_every)
    consecutive_failures = 0
    try:
        create_layers(warehouse)
        while ingest_query.isActive:
            refresh_period = get_current_period(refresh_every)
            try:
                route(warehouse)
                if refresh_period != last_refresh_period:
                    refresh_and_publish()
                    last_refresh_period = refresh_period
                if get_current_period(compact_every) != last_compaction_period:
                    compact_main_tables(warehouse)
                    last_compaction_period = get_current_period(compact_every)
                consecutive_failures = 0
            except Exception:
                consecutive_failures += 1
                if consecutive_failures == MAX_FAILED_RUNS:
                    raise
                logger.exception("a run failed; its work is left to the next one")
            ingest_query.awaitTermination(
                seconds_until_next_interval(route_every, time.time())
            )
    finally:
        ingest_query.stop()
    ingest_query.awaitTermination()
    route(warehouse)
    refresh_and_publish()


def seconds_until_next_interval(interval: timedelta, now: float) -> float:
    """Return the seconds from `now` (epoch seconds) until just after the next multiple of `interval`."""
    return interval.total_seconds() - now % interval.total_seconds() + 0.01


def run_on_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the service on copies of the stored layers until the topic is drained, and return the gold table.

    `serve` itself runs until it is stopped. The result has the same columns as `refresh_gold`.
    """
    warehouse = create_working_copy(spark, sf_dir, *EVENT_LAYERS)
    serve(
        warehouse, ingest_job(stream_table(spark, sf_dir, AD_EVENTS)).start(warehouse)
    )
    return from_stored(warehouse.read(GOLD))
