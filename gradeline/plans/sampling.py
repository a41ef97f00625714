"""Jobs that shuffle, split and batch the valid flower rows reproducibly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.operators import sampling as sm
from gradeline.plans.flowers import _valid


def seeded_shuffle(spark: SparkSession, root: str, seed=10, salt=0) -> DataFrame:
    """Partition-independent permutation of the valid rows: md5 key and 0-based position."""
    return sm.seeded_shuffle(_valid(spark, root), seed, salt).select("sample_id", "key", "pos")


def train_val_split(spark: SparkSession, root: str, seed=10, fraction=0.8) -> DataFrame:
    """Exact-size seeded train/validation split of the valid rows."""
    return sm.train_val_split(_valid(spark, root), seed, fraction).select("sample_id", "pos", "split")


def batched_rows(valid: DataFrame, seed=10, size: int = 16, epoch: int = 1, fraction=0.8) -> DataFrame:
    """Valid rows with split, ``pos`` within the split and ``batch_id``.

    Training rows reshuffle with salt ``epoch``; validation rows keep sample_id order.
    """
    split = sm.train_val_split(valid, seed, fraction).drop("pos", "key")
    train = sm.assign_batches(split.filter(F.col("split") == "train"), size, seed=seed, epoch=epoch).drop("key")
    val = sm.assign_batches(split.filter(F.col("split") == "val"), size)
    return train.unionByName(val)


def assign_batches(spark: SparkSession, root: str, seed=10, size: int = 16, epoch: int = 1) -> DataFrame:
    """Mini-batch ids of the valid rows: training reshuffled per epoch, validation fixed."""
    return batched_rows(_valid(spark, root), seed, size, epoch).select("sample_id", "split", "pos", "batch_id")


def collate_batches(spark: SparkSession, root: str, seed=10, size: int = 16, epoch: int = 1) -> DataFrame:
    """Each mini-batch as a feature matrix and label vector in position order."""
    rows = batched_rows(_valid(spark, root), seed, size, epoch)
    return sm.collate_batches(rows, ["split"])


def batch_counts(spark: SparkSession, root: str, seed=10, size: int = 16) -> DataFrame:
    """Rows, full batches and batches per split for a batch size."""
    split = sm.train_val_split(_valid(spark, root), seed)
    return sm.batch_counts(split, size, ["split"])
