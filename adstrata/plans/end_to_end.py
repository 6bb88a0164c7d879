"""Run the pipeline end to end, from the topic to gold, for an initial load or to recover from an outage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.operators.gold import advertiser_totals, from_stored, gold_figures, tally
from adstrata.plans.layers import create_layers
from adstrata.plans.refresh import publish_gold, refresh
from adstrata.plans.route import route
from adstrata.schemas import AD_EVENTS, EVENT_LAYERS, SILVER
from adstrata.session import materialize
from adstrata.sources.snapshot import (
    create_temp_warehouse,
    stream_table,
    create_working_copy,
)
from adstrata.sources.warehouse import Warehouse
from adstrata.streaming.ingest import ingest_job


def run_pipeline(
    warehouse: Warehouse, messages: DataFrame, checkpoint: str | None = None
) -> DataFrame:
    """Drain the `messages` stream into bronze, route all pending rows, then refresh and return gold.

    Each stage commits independently and starts from stored state, so rerunning the same call resumes
    the pipeline after an interruption at any point.
    """
    _ingest_and_route(warehouse, messages, checkpoint)
    return refresh(warehouse)


def first_start_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build gold from the topic alone, as an initial load into four empty layers.

    Ingest, routing and refresh run in sequence, each reading the previous stage's stored output. Every delivered
    message lands in silver, silver_nok or a quarantine table. The result has the same columns as `refresh_gold`.
    """
    return from_stored(
        run_pipeline(
            create_temp_warehouse(spark), stream_table(spark, sf_dir, AD_EVENTS)
        )
    )


def resume_stored_layers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catch up copies of the stored layers with the topic, and return gold with each advertiser's `silver_count`.

    This is the recovery run after an outage. New events get ids above all existing ones, and are routed together
    with the old backlog. A pending row that already exists in a target is flagged as processed but not reinserted.
    """
    warehouse = create_working_copy(spark, sf_dir, *EVENT_LAYERS)
    _ingest_and_route(warehouse, stream_table(spark, sf_dir, AD_EVENTS))
    with warehouse.transaction() as tx:
        totals = materialize(advertiser_totals(tally(tx.read(SILVER))))
        publish_gold(tx, totals)
    return gold_figures(totals, F.col("row_count").alias("silver_count"))


def _ingest_and_route(
    warehouse: Warehouse, messages: DataFrame, checkpoint: str | None = None
) -> None:
    create_layers(warehouse)
    ingest_job(messages).drain(warehouse, checkpoint)
    route(warehouse)
