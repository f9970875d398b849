"""Parquet sinks, catalog registration and SQL over the lake."""
