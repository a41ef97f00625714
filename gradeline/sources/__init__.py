"""Scans and sinks: Parquet tables, CSV, image folders, checkpoints, metrics."""
