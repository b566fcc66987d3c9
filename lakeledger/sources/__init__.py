"""Readers and writers at the edges of the pipeline: Parquet, JSON Lines, catalog tables."""
