"""Ad-event ingestion, quality routing and advertiser analytics on Apache Spark."""

__version__ = "0.1.0"
