"""Reading the experiment tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "class_names", "search_space", "flower_samples", "image_objects", "training_runs",
    "run_events", "batch_losses", "checkpoint_meta", "checkpoint_tensors", "search_trials",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
