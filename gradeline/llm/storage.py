"""Tables and folders that a job keeps in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.session import scratch_path

#: Rows of a lookup side that may be sent to every executor.
BROADCAST_ROWS = 100_000


def shared_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder below ``spark.checkpoint.dir``."""
    return scratch_path(spark, name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that outlive any executor, and run the
    work above them once.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lookup(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcasting if it is small; otherwise Spark joins it by shuffling."""
    small = df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return F.broadcast(df) if small else df
