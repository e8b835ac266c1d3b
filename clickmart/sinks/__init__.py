"""Sinks: Parquet layers, partitioned layers and key-merged tables."""
