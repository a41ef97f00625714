"""Logistic units fitted over a whole table at once by Newton's method.

Every round is one aggregate over the rows: the gradient and Hessian sums of
each class's unit, whose number depends on the feature count alone. Nothing but
these sums reaches the driver, and no task holds more than its own partition.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeline.functions.math import bce_from_logit, sigmoid


def logit(x: Column, unit: Column, width: int) -> Column:
    """x·w + b in double; ``unit`` holds the weights, then the bias."""
    total = unit[width]
    for i in range(width):
        total = total + x[i].cast("double") * unit[i]
    return total


def _sums(examples: DataFrame, units: dict[int, np.ndarray], width: int) -> dict[int, tuple]:
    """Mean loss, gradient and Hessian of every class's unit."""
    given = F.array(*[F.struct(F.lit(c).alias("target"), F.array(*[F.lit(float(w)) for w in u]).alias("unit"))
                      for c, u in units.items()])
    rows = examples.select("features", "label", F.inline(given))
    y = (F.col("label") == F.col("target")).cast("double")
    rows = rows.select("target", "features", y.alias("y"), logit(F.col("features"), F.col("unit"), width).alias("z"))
    rows = rows.withColumn("p", sigmoid(F.col("z")))
    x = [F.col("features")[i].cast("double") for i in range(width)] + [F.lit(1.0)]
    pairs = [(i, j) for i in range(width + 1) for j in range(i + 1)]
    error, slope = F.col("p") - F.col("y"), F.col("p") * (F.lit(1.0) - F.col("p"))
    found = rows.groupBy("target").agg(
        F.avg(bce_from_logit(F.col("z"), F.col("y"))).alias("loss"),
        F.array(*[F.avg(error * a) for a in x]).alias("gradient"),
        F.array(*[F.avg(slope * x[i] * x[j]) for i, j in pairs]).alias("hessian")).collect()
    out = {}
    for r in found:
        h = np.zeros((width + 1, width + 1))
        for (i, j), value in zip(pairs, r["hessian"], strict=True):
            h[i, j] = h[j, i] = value
        out[r["target"]] = r["loss"], np.array(r["gradient"]), h
    return out


def fit_one_vs_rest(examples: DataFrame, classes: list[int], width: int, penalty: float = 1e-4,
                    rounds: int = 50, tolerance: float = 1e-8) -> dict[int, np.ndarray]:
    """Per class the unit (weights, then bias) that tells it from the rest.

    ``examples`` has finite ``features`` and a ``label``. The squared size of
    a unit is penalised, so one exists for separable classes too. A step that
    would raise the loss is halved until it doesn't. A table without rows gives
    zero units.
    """
    units = {c: np.zeros(width + 1) for c in classes}
    kept: dict[int, tuple] = {}
    steps = {c: np.zeros(width + 1) for c in classes}
    for _ in range(rounds):
        for c, (loss, gradient, hessian) in _sums(examples, {c: units[c] + steps[c] for c in classes}, width).items():
            unit = units[c] + steps[c]
            loss += penalty / 2 * float(unit @ unit)
            if c in kept and loss > kept[c] + 1e-12:
                steps[c] = steps[c] / 2
                continue
            units[c], kept[c] = unit, loss
            steps[c] = -np.linalg.solve(hessian + penalty * np.eye(width + 1), gradient + penalty * unit)
        if not kept or max(np.abs(s).max() for s in steps.values()) < tolerance:
            break
    return units


def most_likely_class(rows: DataFrame, units: dict[int, np.ndarray], width: int, features: str = "features") -> DataFrame:
    """Add ``prediction``, the class whose unit gives the highest probability (the lowest on ties), and that ``p``."""
    scored = F.array(*[F.struct(sigmoid(logit(F.col(features), F.array(*[F.lit(float(w)) for w in u]), width)).alias("p"),
                                F.lit(-c).alias("order")) for c, u in units.items()])
    best = rows.withColumn("_best", F.array_max(scored))
    return best.withColumn("prediction", -F.col("_best.order")).withColumn("p", F.col("_best.p")).drop("_best")
