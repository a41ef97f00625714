"""Saved models: picking a checkpoint and loading its parameters.

A checkpoint is the ``checkpoint_tensors`` rows of one (run_id, epoch):
row ``(layer, kind, i)`` holds ``value[j]`` over output units j, with Adam's
``m`` and ``v`` beside it. Models are small next to the data (their size is
fixed by the architecture), so scoring ships them to executors whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest model, in parameters, that scoring ships to every executor.
MAX_BROADCAST_PARAMS = 50_000_000


@dataclass
class Layer:
    w: np.ndarray  # [inputs, outputs]
    b: np.ndarray  # [outputs]


def pick_checkpoint(tensors: DataFrame, runs: DataFrame, model: str) -> tuple[str, int]:
    """Default model of a kind: smallest run_id with saved tensors, at its latest epoch."""
    kinds = runs.filter(F.col("model") == model).select("run_id")
    row = (tensors.join(kinds, "run_id", "left_semi").groupBy("run_id")
           .agg(F.max("epoch").alias("epoch")).orderBy("run_id").first())
    if row is None:
        raise ValueError(f"no saved {model} checkpoint")
    return row["run_id"], int(row["epoch"])


def checkpoint_rows(tensors: DataFrame, run_id: str, epoch: int) -> DataFrame:
    """Tensor rows of one checkpoint; both keys are pushed to the Parquet scan."""
    return tensors.filter((F.col("run_id") == F.lit(run_id)) & (F.col("epoch") == F.lit(int(epoch))))


def load_logistic(tensors: DataFrame, run_id: str, epoch: int, width: int = 4) -> tuple[list, float | None]:
    """(weights w_0..w_{width-1}, bias) as Python floats; a missing entry is None."""
    rows = (checkpoint_rows(tensors, run_id, epoch).filter(F.col("layer") == 0)
            .select("kind", "i", F.col("value")[0].cast("double").alias("v")).collect())
    w = [None] * width
    b = None
    for r in rows:
        if r["kind"] == "w" and 0 <= r["i"] < width:
            w[r["i"]] = r["v"]
        elif r["kind"] == "b":
            b = r["v"]
    return w, b


def load_mlp(tensors: DataFrame, run_id: str, epoch: int) -> list[Layer]:
    """Dense layers of a checkpoint, weights as [inputs, outputs] float64 matrices."""
    size = checkpoint_rows(tensors, run_id, epoch).agg(
        F.sum(F.size("value")).alias("n")).first()["n"] or 0
    if size > MAX_BROADCAST_PARAMS:
        raise ValueError(f"model of {size} parameters exceeds the broadcast bound")
    rows = checkpoint_rows(tensors, run_id, epoch).select("layer", "kind", "i", "value").collect()
    by_layer: dict[int, dict] = {}
    for r in rows:
        d = by_layer.setdefault(r["layer"], {"w": {}, "b": None})
        if r["kind"] == "w":
            d["w"][r["i"]] = r["value"]
        else:
            d["b"] = r["value"]
    layers = []
    for layer in sorted(by_layer):
        d = by_layer[layer]
        n_in = max(d["w"]) + 1 if d["w"] else 0
        n_out = len(d["b"]) if d["b"] is not None else len(next(iter(d["w"].values())))
        w = np.zeros((n_in, n_out))
        for i, vals in d["w"].items():
            w[i, :] = vals
        b = np.asarray(d["b"] if d["b"] is not None else np.zeros(n_out), dtype=np.float64)
        layers.append(Layer(w, b))
    return layers


def run_config(runs: DataFrame, run_id: str):
    """The ``training_runs`` row of one run."""
    row = runs.filter(F.col("run_id") == F.lit(run_id)).first()
    if row is None:
        raise ValueError(f"unknown run {run_id}")
    return row
