"""Streaming detection of heavy-hitter pages using a fixed number of counters.

The counters are a Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012). With
k counters, no page is undercounted by more than 1 / (k + 1) of all rows, regardless of arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.counters import row_count, sum_counters
from adstrata.operators.parsing import parse_events
from adstrata.schemas import AD_EVENTS, Table
from adstrata.session import cached
from adstrata.sources.snapshot import create_temp_warehouse, stream_table
from adstrata.sources.warehouse import Transaction, Warehouse
from adstrata.streaming.job import Batch, StreamJob

MAX_COUNTERS = 2_000
HEAVY_HITTER_DIVISOR = 200

PAGE_SUMMARY = Table(
    "page_summary", {"page_url": "string", "estimated_count": "bigint"}
)
_TOTAL = "page_summary:total"
_UNDERCOUNT = "page_summary:undercount"


def heavy_pages_job(messages: DataFrame, counters: int = MAX_COUNTERS) -> StreamJob:
    """Build a job that merges each batch's page counts into the summary and prunes it to at most `counters` rows."""

    def process_batch(tx: Transaction, batch: Batch) -> None:
        count = F.col("estimated_count")
        with cached(
            batch.rows.groupBy("page_url").agg(row_count("estimated_count"))
        ) as batch_counts:
            merged = (
                batch_counts.union(tx.read(PAGE_SUMMARY))
                .groupBy("page_url")
                .agg(*sum_counters(["estimated_count"]))
            )
            with cached(merged.orderBy(count.desc()).limit(counters + 1)) as top_pages:
                num_pages, min_count = top_pages.agg(row_count(), F.min(count)).first()
                decrement = min_count if num_pages > counters else 0
                tx.replace(
                    PAGE_SUMMARY,
                    top_pages.withColumn("estimated_count", count - decrement).filter(
                        count > 0
                    ),
                )
            tx.marks[_UNDERCOUNT] = tx.marks.get(_UNDERCOUNT, 0) + decrement
            tx.marks[_TOTAL] = (
                tx.marks.get(_TOTAL, 0)
                + batch_counts.agg(*sum_counters(["estimated_count"])).first()[0]
            )

    return StreamJob(
        "heavy_pages", parse_events(messages).select("page_url").dropna(), process_batch
    )


def heavy_pages(warehouse: Warehouse, one_in: int = HEAVY_HITTER_DIVISOR) -> DataFrame:
    """Return every page whose share of rows may exceed 1 / `one_in`, allowing for the summary's undercount."""
    with warehouse.transaction() as tx:
        total = tx.marks.get(_TOTAL, 0)
        undercount = tx.marks.get(_UNDERCOUNT, 0)
        pages = tx.read(PAGE_SUMMARY).filter(
            (F.col("estimated_count") + undercount) * one_in > total
        )
    return pages.withColumn("total_count", F.lit(total).cast("bigint"))


def approx_heavy_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pages that account for more than about 0.5% of the topic's rows, with estimated counts.

    There are no false negatives, and estimates undercount by at most 0.05% of `total_count`, the exact number of
    rows with a page. Pages are grouped by full URL. Only 2,000 counters are kept between batches.
    """
    return heavy_pages(
        heavy_pages_job(stream_table(spark, sf_dir, AD_EVENTS)).drain(
            create_temp_warehouse(spark)
        )
    )
