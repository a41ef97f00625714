"""Jobs over training runs, their batch logs and their event streams (as tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradeline.operators import runs as rn
from gradeline.sources.tables import read_table


def epoch_loss(spark: SparkSession, root: str) -> DataFrame:
    """Each run's training loss per epoch from its logged batch losses."""
    return rn.epoch_loss(read_table(spark, root, "batch_losses"))


def evaluation_loss(spark: SparkSession, root: str) -> DataFrame:
    """Validation loss per run and epoch under three reductions."""
    return rn.evaluation_loss(read_table(spark, root, "batch_losses"))


def train_val_loss_gap(spark: SparkSession, root: str) -> DataFrame:
    """How much validation loss exceeds training loss per run and evaluated epoch."""
    return rn.train_val_loss_gap(read_table(spark, root, "batch_losses"))


def batch_loss_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and tail of each run's training batch losses."""
    return rn.batch_loss_quantiles(read_table(spark, root, "batch_losses"))


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """One line per run: config, progress, last and best loss, checkpoints, end state."""
    return rn.run_summary(read_table(spark, root, "training_runs"), read_table(spark, root, "run_events"))


def convergence_epoch(spark: SparkSession, root: str, threshold: float = 0.1) -> DataFrame:
    """First epoch at which each run's reported loss falls below the threshold."""
    return rn.convergence_epoch(read_table(spark, root, "run_events"), threshold)


def lr_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Final epoch loss of runs grouped by model, target and learning rate."""
    return rn.lr_comparison(read_table(spark, root, "training_runs"), read_table(spark, root, "run_events"))


def stale_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs that started but never ended, with their last event, as of the stream's end."""
    return rn.stale_runs(read_table(spark, root, "run_events"))


def run_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Each run's root run and depth along its fork links."""
    return rn.run_lineage(read_table(spark, root, "training_runs"))


def write_run_metrics(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Long-form metrics per run, epoch and split, written partitioned by run_id and read back.

    Partitions are overwritten dynamically, so a rerun replaces a run's
    metrics instead of appending a second copy.
    """
    from gradeline.session import scratch_path
    out = out or scratch_path(spark, "run-metrics")
    metrics = rn.run_metrics(read_table(spark, root, "batch_losses"))
    metrics.repartition("run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(out)
    return spark.read.parquet(out).select("run_id", "epoch", "split", "metric", "value")


def weighted_epoch_loss(spark: SparkSession, root: str) -> DataFrame:
    """Training loss per run and epoch: the plain mean of batch losses and the mean over rows."""
    return rn.weighted_epoch_loss(read_table(spark, root, "batch_losses"))


def plan_restarts(spark: SparkSession, root: str) -> DataFrame:
    """Where each unfinished run can be taken up again, and what that costs in epochs."""
    from gradeline.operators.checkpoints import restorable_epochs
    saved = restorable_epochs(read_table(spark, root, "checkpoint_meta"), read_table(spark, root, "checkpoint_tensors"))
    return rn.plan_restarts(read_table(spark, root, "training_runs"), read_table(spark, root, "run_events"), saved)
