"""Ingest delivered CSV files into the raw zone and expose them as bronze tables."""
