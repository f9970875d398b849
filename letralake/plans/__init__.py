"""The Bronze to Gold pipeline, runnable jobs and DuckDB reference statements."""
