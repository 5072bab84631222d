"""Readers and writers for raw JSON lines, Parquet tables, materialized stages and upsert tables."""
