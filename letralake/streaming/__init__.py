"""Structured Streaming over landed-file arrivals."""
