"""Readers and writers for Parquet tables, streams, CSV exports and incrementally updated tables."""
