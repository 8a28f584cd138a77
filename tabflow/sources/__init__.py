"""Sources and sinks: tables, CSV, Parquet, message topics and saved models."""
