"""Cleaning, integration, Gold datasets, ranks, quality checks and analyses."""
