"""Readers and writers for directories, zipped CSV, Parquet, CSV, JSON Lines, JDBC and keyed tables."""
