"""Numerically careful loss and activation expressions on Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(z: Column) -> Column:
    """1 / (1 + exp(-z))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def bce_from_logit(z: Column, y: Column) -> Column:
    """Binary cross-entropy from the logit, finite for any finite z.

    max(z, 0) - z*y + ln(1 + exp(-|z|)) equals -(y ln p + (1-y) ln(1-p))
    without taking the log of a probability that rounds to 0.
    """
    return F.greatest(z, F.lit(0.0)) - z * y.cast("double") + F.log1p(F.exp(-F.abs(z)))


def threshold_prediction(p: Column, t: float = 0.5) -> Column:
    """1 when p >= t, else 0; NaN gives 0 (Spark orders NaN above every number)."""
    return F.when(F.isnan(p) | p.isNull(), F.lit(0)).when(p >= F.lit(t), F.lit(1)).otherwise(F.lit(0))


def argmax_lowest(a: Column) -> Column:
    """0-based index of the largest element, the lowest index on ties."""
    return (F.array_position(a, F.array_max(a)) - F.lit(1)).cast("int")


def logsumexp(a: Column) -> Column:
    """ln(sum(exp(a))) computed around the maximum."""
    mx = F.array_max(a)
    total = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + F.exp(x - mx))
    return mx + F.log(total)


def softmax_cross_entropy(outputs: Column, label: Column) -> Column:
    """logsumexp(outputs) - outputs[label]."""
    return logsumexp(outputs) - F.element_at(outputs, label + F.lit(1))
