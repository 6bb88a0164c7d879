"""Event sources and table storage: Kafka, files, JDBC and the Parquet warehouse."""
