"""Readers and writers for Parquet folders, dated snapshots, SQL databases and catalog tables."""
