"""Continuous ingest of delivered CSV files with Structured Streaming."""
