"""Readers and writers for raw CSV files, Parquet tables and incrementally updated tables."""
