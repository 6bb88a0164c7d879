"""Read and write message archives: text files with one message per line, partitioned by date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstrata.session import get_parallelism
from adstrata.sources.snapshot import file_stream_reader

# Matches a folder named `2025-04-07` as well as one named `date=2025-04-07`.
_DATE_FOLDER_PATTERN = r"(\d{4}-\d{2}-\d{2})/[^/]*$"
_BYTE_ORDER_MARK = "\ufeff"


def write_archive(messages: DataFrame, path: str) -> None:
    """Write non-empty, single-line payloads, partitioned by date, so that they round-trip byte for byte.

    Payloads that start with a byte-order mark (BOM) go to separate files, each prefixed with an extra BOM.
    """
    line = F.col("line")
    date = F.col("msg_time").cast("date").alias("date")
    payloads = messages.select(
        F.col("msg_value").cast("string").alias("line"), date, "msg_offset"
    )
    lines = payloads.filter((line != "") & ~line.contains("\n") & ~line.contains("\r"))
    lines.filter(~line.startswith(_BYTE_ORDER_MARK)).select(
        line, "date"
    ).write.partitionBy("date").text(path)

    bucket = F.pmod(F.hash("msg_offset"), F.lit(get_parallelism(messages.sparkSession)))
    bom_lines = lines.filter(line.startswith(_BYTE_ORDER_MARK)).withColumn(
        "lane", bucket
    )
    numbered = bom_lines.withColumn(
        "place", F.row_number().over(Window.partitionBy("lane", "date").orderBy(line))
    )
    output_line = F.concat(
        F.when(F.col("place") == 1, _BYTE_ORDER_MARK).otherwise(""), line
    )
    output_df = numbered.sortWithinPartitions("lane", "date", "place").select(
        output_line, "lane", "date"
    )
    output_df.write.option("maxRecordsPerFile", 0).partitionBy("lane", "date").text(
        f"{path}/marked"
    )


def stream_archive(spark: SparkSession, path: str) -> DataFrame:
    """Stream every line under `path` as a message with the `ad_events` schema.

    `msg_time` is midnight on the partition date, and `topic` holds the file path so that quarantined
    lines can be traced to their source. A byte-order mark at the very start of a file is stripped.
    All other bytes of a line are preserved.
    """
    lines = file_stream_reader(spark).option("recursiveFileLookup", True).text(path)
    file_path = F.col("_metadata.file_path")
    return lines.select(
        F.lit(None).cast("bigint").alias("msg_offset"),
        F.lit(None).cast("int").alias("msg_partition"),
        file_path.alias("topic"),
        F.lit(None).cast("binary").alias("msg_key"),
        F.col("value").cast("binary").alias("msg_value"),
        F.regexp_extract(F.substring_index(file_path, "/", -2), _DATE_FOLDER_PATTERN, 1)
        .try_cast("timestamp_ntz")
        .alias("msg_time"),
        F.lit(None).cast("int").alias("msg_time_type"),
    )
