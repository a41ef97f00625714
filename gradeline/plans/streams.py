"""Streaming jobs over the run events, each run with fresh sink and checkpoint folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeline.session import scratch_path
from gradeline.streaming import events as st


def run_status_stream(spark: SparkSession, root: str) -> DataFrame:
    """Final live status of every run folded from the event stream."""
    base = scratch_path(spark, "run-status")
    return st.run_status_stream(spark, root, f"{base}/table", f"{base}/checkpoint")


def stream_epoch_losses(spark: SparkSession, root: str) -> DataFrame:
    """Epoch losses emitted from the event stream into a Parquet sink, once each."""
    base = scratch_path(spark, "epoch-losses")
    return st.stream_epoch_losses(spark, root, f"{base}/sink", f"{base}/checkpoint")


def stream_silent_runs(spark: SparkSession, root: str, seconds: int = 60) -> DataFrame:
    """Each silence of a run that hadn't ended, reported from the event stream."""
    base = scratch_path(spark, "silent-runs")
    return st.stream_silent_runs(spark, root, f"{base}/sink", f"{base}/checkpoint", seconds)


def stream_run_errors(spark: SparkSession, root: str) -> DataFrame:
    """Failed runs' error events emitted from the stream into a Parquet sink."""
    base = scratch_path(spark, "run-errors")
    return st.stream_run_errors(spark, root, f"{base}/sink", f"{base}/checkpoint")


def merge_epoch_losses(spark: SparkSession, root: str) -> DataFrame:
    """Loss table upserted from the event stream, later reports replacing earlier ones."""
    base = scratch_path(spark, "loss-table")
    return st.stream_merge_epoch_losses(spark, root, f"{base}/table", f"{base}/checkpoint")
