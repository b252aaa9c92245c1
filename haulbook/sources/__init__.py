"""Data sources and sinks: Parquet folders, CSV exports, table stores and databases."""
