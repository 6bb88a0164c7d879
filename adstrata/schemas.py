"""Table schemas for the Kafka topic, the four layers, the quarantine tables for rejected rows, and the archive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Table:
    """A table's name and its columns with their SQL types.

    `folder_per` is an optional partition spec of (name, SQL expression). Each write creates one folder per value.
    """

    name: str
    columns: dict[str, str]
    folder_per: tuple[str, str] | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select the schema's columns in order, cast them to their declared types, and append `extra_columns`."""
        return df.selectExpr(
            *[
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            ],
            *extra_columns,
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from joins and unions."""
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in self.columns.items()
        )
        return spark.sql(f"SELECT {null_columns} WHERE false")


# The fields of a tab-separated message, in payload order.
EVENT_FIELDS = {
    "user_id": "bigint",
    "event_name": "string",
    "advertiser": "string",
    "campaign": "int",
    "gender": "string",
    "income": "string",
    "page_url": "string",
    "region": "string",
    "country": "string",
}
TEXT_FIELDS = [name for name, dtype in EVENT_FIELDS.items() if dtype == "string"]

# Routing passes these fields through unchanged and combines region and country into `location`.
ROUTED_FIELDS = {
    name: dtype
    for name, dtype in EVENT_FIELDS.items()
    if name not in ("region", "country")
}

# Deduplication key: deliveries with the same partition and offset are the same message.
MESSAGE_KEY = ["msg_partition", "msg_offset"]

AD_EVENTS = Table(
    "ad_events",
    {
        "msg_offset": "bigint",
        "msg_partition": "int",
        "topic": "string",
        "msg_key": "binary",
        "msg_value": "binary",
        "msg_time": "timestamp_ntz",
        "msg_time_type": "int",
    },
)

BRONZE = Table(
    "bronze",
    {
        "id": "bigint",
        **EVENT_FIELDS,
        "ingestion_time": "timestamp_ntz",
        "processed": "boolean",
    },
)

SILVER = Table(
    "silver",
    {
        "id": "bigint",
        **ROUTED_FIELDS,
        "location": "string",
        "cleaning_time": "timestamp_ntz",
        "processed": "boolean",
    },
)

SILVER_NOK = Table("silver_nok", SILVER.columns)

# Downstream consumers of gold expect three of the income rates and the campaign as strings.
GOLD = Table(
    "gold",
    {
        "advertiser": "string",
        "ctr": "double",
        "conversion_rate": "double",
        "conversion_click_rate": "double",
        "male_female_rate": "double",
        "income_25k_50k_rate": "string",
        "income_25k_below_rate": "string",
        "income_50k_75k_rate": "string",
        "income_75k_99k_rate": "double",
        "income_100k_above_rate": "double",
        "city_most_engaged": "string",
        "campaign_most_engaged": "string",
        "agg_time": "timestamp_ntz",
    },
)

TARGETS = (SILVER, SILVER_NOK)
EVENT_LAYERS = (BRONZE, *TARGETS)
LAYERS = (*EVENT_LAYERS, GOLD)
# The column that records when an event entered each layer.
TIMESTAMP_COLUMN_BY_LAYER = {
    BRONZE.name: "ingestion_time",
    SILVER.name: "cleaning_time",
    SILVER_NOK.name: "cleaning_time",
}

INGEST_QUARANTINE = Table(
    "ingest_quarantine", {**AD_EVENTS.columns, "ingestion_time": "timestamp_ntz"}
)
ROUTING_QUARANTINE = Table(
    "routing_quarantine", {**SILVER.columns, "target_table": "string"}
)
EXPORT_QUARANTINE = Table("export_quarantine", GOLD.columns)
BRONZE_ARCHIVE = Table(
    "bronze_archive", BRONZE.columns, folder_per=("date", "date(ingestion_time)")
)
