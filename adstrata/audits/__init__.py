"""Read-only data quality checks for the event feed and the stored layers."""
