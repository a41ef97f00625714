"""Evaluation aggregates: accuracy, confusion counts, loss reductions, gradients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accuracy(scored: DataFrame, by: list[str]) -> DataFrame:
    """n, correct and ``100 * correct / n`` per group (null when n is 0)."""
    g = scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                F.count_if(F.col("is_correct")).alias("correct"))
    return g.withColumn("accuracy", F.try_divide(F.col("correct") * F.lit(100.0), F.col("n")))


def accuracy_over(scored: DataFrame, groups: DataFrame, on: list[str]) -> DataFrame:
    """:func:`accuracy` with every row of ``groups`` present, empty ones giving n = 0."""
    acc = accuracy(scored, on)
    out = groups.join(acc, on, "left")
    return out.select(*on, F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("correct", F.lit(0)).alias("correct"),
                      "accuracy")


def confusion_matrix(scored: DataFrame, labels: list[int], by: list[str] | None = None) -> DataFrame:
    """(label, prediction, n) for every cell of labels × labels, zeros included.

    Counts are one partial + final aggregate; the k² grid is a literal
    array exploded on the (small) counts, not a join against the data.
    """
    by = list(by or [])
    counts = scored.groupBy(*by, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    cells = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"))
                      for a in labels for b in labels])
    if by:
        keys = counts.select(*by).distinct()
    else:
        keys = counts.sparkSession.range(1).select()
    grid = keys.select(*by, F.inline(cells))
    out = grid.join(counts, [*by, "label", "prediction"], "left")
    return out.select(*by, "label", "prediction", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def logistic_gradient(scored: DataFrame, width: int = 4, by: list[str] | None = None) -> DataFrame:
    """Mean (p - y) * x_i and (p - y), with the mean loss and n, as (kind, i, grad) rows.

    One partial + final aggregate of width + 3 sums per group, whatever the row count.
    """
    by = list(by or [])
    r = F.col("p") - F.col("y").cast("double")
    aggs = [F.avg(r * F.col("features")[i].cast("double")).alias(f"g{i}") for i in range(width)]
    g = scored.groupBy(*by).agg(*aggs, F.avg(r).alias("gb"), F.avg("loss").alias("loss"),
                                F.count(F.lit(1)).alias("n"))
    entries = [F.struct(F.lit("w").alias("kind"), F.lit(i).alias("i"), F.col(f"g{i}").alias("grad"))
               for i in range(width)]
    entries.append(F.struct(F.lit("b").alias("kind"), F.lit(0).alias("i"), F.col("gb").alias("grad")))
    return g.select(*by, F.inline(F.array(*entries)), "loss", "n")


def adam_update(params: DataFrame, grads: DataFrame, lr, on: list[str], b1: float = 0.9,
                b2: float = 0.999, eps: float = 1e-5, optimizer: str = "adam", weight_decay: float = 0.0) -> DataFrame:
    """One optimizer step joined on ``on``; ``lr`` is a number or a column name.

    Adam (Kingma and Ba 2015) with bias correction and t = step + 1; AdamW
    (Loshchilov and Hutter 2019) decays weights first; SGD is w - lr * g.
    """
    lr_c = F.col(lr) if isinstance(lr, str) else F.lit(float(lr))
    j = params.join(grads, on, "inner")
    t = (F.col("step") + F.lit(1)).cast("bigint")
    g = F.col("grad")
    m2 = F.lit(b1) * F.col("m") + F.lit(1 - b1) * g
    v2 = F.lit(b2) * F.col("v") + F.lit(1 - b2) * g * g
    if optimizer == "sgd":
        return j.select(*on, (F.col("value") - lr_c * g).alias("value"), F.col("m"), F.col("v"), t.alias("step"))
    w = F.col("value")
    if optimizer == "adamw":
        w = w * (F.lit(1.0) - lr_c * F.lit(weight_decay))
    mhat = F.col("_m2") / (F.lit(1.0) - F.pow(F.lit(b1), F.col("_t")))
    vhat = F.col("_v2") / (F.lit(1.0) - F.pow(F.lit(b2), F.col("_t")))
    j = j.withColumn("_m2", m2).withColumn("_v2", v2).withColumn("_t", t).withColumn("_w", w)
    return j.select(*on, (F.col("_w") - lr_c * mhat / (F.sqrt(vhat) + F.lit(eps))).alias("value"),
                    F.col("_m2").alias("m"), F.col("_v2").alias("v"), F.col("_t").alias("step"))
