"""Literacy lake on Spark: landing, per-file cleaning, Silver, Gold and quality checks."""
