"""Reproducible shuffles, exact splits and mini-batches without one big partition.

A global rank by hash key is computed in two passes: rows are bucketed by
the key's top bits, the bucket sizes (a small table) become offsets, and each
row's position is its bucket offset plus its rank inside the bucket. Keys are
uniform, so buckets stay balanced at any scale and no window runs unpartitioned.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeline.functions.hashing import KEY_BITS, hash_key


def _bucket_offsets(df: DataFrame, by: list[str], bucket_col: str) -> DataFrame:
    """Start offset of each bucket within its group (``by``), as a small table."""
    counts = df.groupBy(*by, bucket_col).agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*by).orderBy(bucket_col) if by else Window.orderBy(bucket_col)
    return counts.withColumn("_off", F.sum("_cnt").over(w) - F.col("_cnt")).drop("_cnt")


def rank_by_key(df: DataFrame, key: str, tie: str, by: list[str] | None = None,
                bucket_bits: int = 12, out: str = "pos") -> DataFrame:
    """0-based rank by (key, tie) within ``by``, gap-free; key must be a 60-bit hash.

    The offsets table has at most ``2**bucket_bits`` rows per group and is
    joined back by bucket; rank within a bucket is a window partitioned by
    bucket, so the sort is spread over all buckets.
    """
    by = list(by or [])
    shift = KEY_BITS - bucket_bits
    b = df.withColumn("_bucket", F.shiftright(F.col(key), shift))
    offsets = _bucket_offsets(b, by, "_bucket")
    w = Window.partitionBy(*by, "_bucket").orderBy(F.col(key), F.col(tie))
    ranked = b.withColumn("_r", F.row_number().over(w) - F.lit(1))
    return (ranked.join(offsets, [*by, "_bucket"], "inner")
            .withColumn(out, (F.col("_off") + F.col("_r")).cast("bigint"))
            .drop("_bucket", "_off", "_r"))


def seeded_shuffle(df: DataFrame, seed, salt=0, id_col: str = "sample_id",
                   out: str = "pos", by: list[str] | None = None) -> DataFrame:
    """Add ``key`` = md5 key of "SEED:SALT:ID" and ``pos``, the 0-based rank by (key, ID).

    ``seed`` and ``salt`` are numbers, or Columns for per-row values (per-run seeds).
    """
    seed_c = seed if isinstance(seed, Column) else F.lit(str(seed))
    salt_c = salt if isinstance(salt, Column) else F.lit(str(salt))
    keyed = df.withColumn("key", hash_key(seed_c, salt_c, F.col(id_col)))
    return rank_by_key(keyed, "key", id_col, by=by, out=out)


def split_point(n: int, fraction) -> int:
    """floor(n * fraction) in exact decimal arithmetic."""
    return int(Fraction(n) * Fraction(str(fraction)))


def _bounds_up_to(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``value``, found by halving."""
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    held = F.array(*[F.lit(b).cast("bigint") for b in bounds])
    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0),
                       lambda n, step: n + F.when(F.get(held, n + step - 1) <= value, step).otherwise(0))


def rank_by_value(df: DataFrame, col: str, by: list[str] | None = None, buckets: int = 1024,
                  out: str = "pos") -> DataFrame:
    """0-based rank by an integer column within ``by``, gap-free, without a global window.

    Buckets lie between quantiles of the column, which one aggregate estimates, so
    they hold about as many rows each, wherever the values lie; ties
    keep the value order, so ``col`` should be unique.
    """
    by = list(by or [])
    shares = [k / buckets for k in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(F.col(col).cast("bigint"), shares, 10 * buckets)).first()[0]
    if bounds is None:
        return df.withColumn(out, F.lit(None).cast("bigint"))
    b = df.withColumn("_bucket", _bounds_up_to(F.col(col), sorted(set(bounds))))
    offsets = _bucket_offsets(b, by, "_bucket")
    w = Window.partitionBy(*by, "_bucket").orderBy(F.col(col))
    ranked = b.withColumn("_r", F.row_number().over(w) - F.lit(1))
    return (ranked.join(offsets, [*by, "_bucket"], "inner")
            .withColumn(out, (F.col("_off") + F.col("_r")).cast("bigint"))
            .drop("_bucket", "_off", "_r"))


def train_val_split(df: DataFrame, seed, fraction=0.8, id_col: str = "sample_id",
                    by: list[str] | None = None) -> DataFrame:
    """Exact-size seeded split: the first floor(n*fraction) positions train, the rest validate.

    n is counted per group of ``by`` and the cut is taken in decimal
    arithmetic, so 150 rows give exactly 120 and 30.
    """
    by = list(by or [])
    shuffled = seeded_shuffle(df, seed, 0, id_col=id_col, by=by)
    if by:
        frac = F.lit(str(fraction)).cast("decimal(38,18)")
        sizes = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"))
        cut = F.floor(F.col("_n").cast("decimal(38,0)") * frac)
        shuffled = shuffled.join(sizes, by, "inner")
        return shuffled.withColumn("split", F.when(F.col("pos") < cut, "train").otherwise("val")).drop("_n")
    cut = split_point(df.count(), fraction)
    return shuffled.withColumn("split", F.when(F.col("pos") < F.lit(cut), "train").otherwise("val"))


def assign_batches(df: DataFrame, size: int, seed=None, epoch: int = 1, id_col: str = "sample_id",
                   by: list[str] | None = None) -> DataFrame:
    """``pos`` and ``batch_id = pos div size``; seeded rows reshuffle per epoch (salt = epoch).

    Without a seed the order is by id. The short last batch is kept.
    """
    by = list(by or [])
    if seed is None:
        ranked = rank_by_value(df, id_col, by=by)
    else:
        ranked = seeded_shuffle(df, seed, epoch, id_col=id_col, by=by)
    return ranked.withColumn("batch_id", F.floor(F.col("pos") / F.lit(size)).cast("bigint"))


def collate_batches(df: DataFrame, by: list[str], features: str = "features", label: str = "label") -> DataFrame:
    """One row per batch: n, the feature matrix and label vector ordered by ``pos``.

    A batch is bounded by the batch size, so gathering it into one row is safe.
    """
    g = df.groupBy(*by, "batch_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sort_array(F.collect_list(F.struct("pos", F.col(features).alias("f"), F.col(label).alias("l")))).alias("_rows"))
    return g.select(*by, "batch_id", "n", F.transform("_rows", lambda r: r["f"]).alias("features"),
                    F.transform("_rows", lambda r: r["l"]).alias("labels"))


def batch_counts(df: DataFrame, size: int, by: list[str]) -> DataFrame:
    """Rows, full batches (n div size) and batches (ceiling) per group."""
    g = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))
    return g.select(*by, "n", F.floor(F.col("n") / F.lit(size)).cast("bigint").alias("full_batches"),
                    F.ceil(F.col("n") / F.lit(size)).cast("bigint").alias("batches"))


def index_within_group(df: DataFrame, by: list[str], order: str, out: str = "idx") -> DataFrame:
    """0-based running number within each group of ``by``, ordered by ``order``."""
    w = Window.partitionBy(*by).orderBy(order)
    return df.withColumn(out, (F.row_number().over(w) - 1).cast("int"))


def rank_sorted(df: DataFrame, by: list[str], order: str, out: str = "idx", partitions: int | None = None) -> DataFrame:
    """0-based, gap-free rank by ``order`` within each group of ``by``, balanced under skew.

    Rows are range-partitioned on (by, order), so a group holding a third of
    all rows is spread over many tasks instead of one window partition. Each
    row's index within its task and group comes from the consecutive
    ``monotonically_increasing_id`` of a sorted partition; per (task, group)
    counts (a small table) turn into offsets. The sorted input is
    checkpointed once so that ids cannot change on recomputation.
    """
    from gradeline.session import checkpoint_root
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    s = (df.repartitionByRange(n, *by, order).sortWithinPartitions(*by, order)
         .withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id()))
    s = s.checkpoint(eager=True)
    parts = s.groupBy("_pid", *by).agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*by).orderBy("_pid")
    parts = parts.withColumn("_off", F.sum("_cnt").over(w) - F.col("_cnt")).drop("_cnt")
    j = s.join(parts, ["_pid", *by], "inner")
    return j.withColumn(out, (F.col("_off") + F.col("_mid") - F.col("_first")).cast("int")).drop(
        "_pid", "_mid", "_first", "_off")
