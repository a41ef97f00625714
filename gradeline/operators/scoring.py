"""Scoring: logits, probabilities, multilayer outputs, predictions and per-row losses."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from gradeline.functions.math import (argmax_lowest, bce_from_logit, sigmoid,
                                      softmax_cross_entropy, threshold_prediction)
from gradeline.operators.models import Layer


# Rows that a task multiplies at a time.
ROWS = 512


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches in slices of at most ``ROWS``, so that their doubles take little memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def _lit_or_null(x):
    return F.lit(x).cast("double") if x is not None else F.lit(None).cast("double")


def score_logistic(df: DataFrame, weights: list, bias, features: str = "features") -> DataFrame:
    """Add ``z = x·w + b`` (in double) and ``p = sigmoid(z)``.

    The weights are literals, so the whole expression stays inside codegen.
    """
    z = _lit_or_null(bias)
    terms = [F.col(features)[i].cast("double") * _lit_or_null(w) for i, w in enumerate(weights)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    z = total + z
    return df.withColumn("z", z).withColumn("p", sigmoid(F.col("z")))


def classify_threshold(scored: DataFrame, t: float = 0.5) -> DataFrame:
    """``prediction`` (p >= t, NaN gives 0) and ``is_correct`` against ``y``."""
    out = scored.withColumn("prediction", threshold_prediction(F.col("p"), t))
    return out.withColumn("is_correct", F.col("prediction") == F.col("y"))


def binary_cross_entropy(scored: DataFrame) -> DataFrame:
    """Per-row ``loss`` from the logit ``z`` and target ``y``."""
    return scored.withColumn("loss", bce_from_logit(F.col("z"), F.col("y")))


def mlp_forward(x: np.ndarray, layers: list[Layer], output_relu: bool = True) -> np.ndarray:
    """h_{l+1} = relu(h_l W + b) for every layer (the last only when output_relu)."""
    h = x
    for k, layer in enumerate(layers):
        h = h @ layer.w + layer.b
        if k < len(layers) - 1 or output_relu:
            h = np.maximum(h, 0.0)
    return h


def _fixed_matrix(arr: pa.Array, width: int) -> np.ndarray:
    """A list<float> Arrow column of equal-length rows as a float64 [n, width] matrix."""
    flat = pc.list_flatten(arr).to_numpy(zero_copy_only=False).astype(np.float64)
    n = len(arr)
    if flat.size != n * width:
        raise ValueError(f"expected rows of {width} values")
    return flat.reshape(n, width)


def score_mlp(df: DataFrame, layers: list[Layer], output_relu: bool = True, features: str = "pixels",
              keep: list[str] | None = None) -> DataFrame:
    """Add ``outputs`` (array<double>) from a dense ReLU network, in Arrow batches.

    Each task multiplies slices of Arrow batches by the broadcast weights; the
    model is shipped once per executor through the closure's broadcast.
    """
    spark = df.sparkSession
    keep = keep or [c for c in df.columns if c != features]
    width = layers[0].w.shape[0]
    bc = spark.sparkContext.broadcast([(l.w, l.b) for l in layers])
    schema = StructType([*[df.schema[c] for c in keep],
                         StructField("outputs", ArrayType(DoubleType()))])

    def run(batches):
        net = [Layer(w, b) for w, b in bc.value]
        for batch in _few_rows(batches):
            x = _fixed_matrix(batch.column(features), width)
            out = mlp_forward(x, net, output_relu)
            cols = [batch.column(c) for c in keep]
            k = out.shape[1]
            offsets = pa.array(np.arange(0, (len(out) + 1) * k, k, dtype=np.int32))
            arr = pa.ListArray.from_arrays(offsets, pa.array(out.reshape(-1), pa.float64()))
            yield pa.RecordBatch.from_arrays([*cols, arr], schema=pa.schema(
                [*[batch.schema.field(c) for c in keep], pa.field("outputs", pa.list_(pa.float64()))]))

    return df.select(*keep, features).mapInArrow(run, schema)


def classify_argmax(scored: DataFrame) -> DataFrame:
    """``prediction`` = lowest index of the largest output; ``is_correct`` against ``label``."""
    out = scored.withColumn("prediction", argmax_lowest(F.col("outputs")))
    return out.withColumn("is_correct", F.col("prediction") == F.col("label"))


def softmax_loss(scored: DataFrame) -> DataFrame:
    """Per-row ``loss`` = logsumexp(outputs) - outputs[label]."""
    return scored.withColumn("loss", softmax_cross_entropy(F.col("outputs"), F.col("label")))


def mlp_backward(x: np.ndarray, y: np.ndarray, layers: list[Layer], output_relu: bool = True):
    """Summed (not averaged) softmax cross-entropy gradients of a batch, and its loss sum.

    With z_l = h_(l-1) W_l + b_l: the output delta is (softmax(h_L) - onehot(y))
    masked by [z_L > 0] under an output ReLU; hidden deltas are
    (d_(l+1) W_(l+1)^T) * [z_l > 0]; dW_l = h_(l-1)^T d_l and db_l = sum(d_l).
    """
    hs, zs = [x], []
    h = x
    last = len(layers) - 1
    for k, layer in enumerate(layers):
        z = h @ layer.w + layer.b
        zs.append(z)
        h = np.maximum(z, 0.0) if (k < last or output_relu) else z
        hs.append(h)
    out = hs[-1]
    mx = out.max(axis=1, keepdims=True)
    e = np.exp(out - mx)
    s = e.sum(axis=1, keepdims=True)
    prob = e / s
    rows = np.arange(len(y))
    loss = float((np.log(s[:, 0]) + mx[:, 0] - out[rows, y]).sum())
    d = prob
    d[rows, y] -= 1.0
    if output_relu:
        d = d * (zs[-1] > 0)
    grads = [None] * len(layers)
    for k in range(last, -1, -1):
        grads[k] = (hs[k].T @ d, d.sum(axis=0))
        if k > 0:
            d = (d @ layers[k].w.T) * (zs[k - 1] > 0)
    return grads, loss


def mlp_gradient_sums(df: DataFrame, layers: list[Layer], output_relu: bool = True,
                      features: str = "pixels", label: str = "label") -> DataFrame:
    """Per-partition gradient sums as (layer, kind, i, sums array<double>, n) rows.

    Each task folds all its Arrow batches into one set of sums before
    yielding, so the shuffle carries one model-sized block per task, not rows.
    """
    spark = df.sparkSession
    width = layers[0].w.shape[0]
    bc = spark.sparkContext.broadcast([(l.w, l.b) for l in layers])
    schema = "layer int, kind string, i int, sums array<double>, n bigint, loss double"

    def run(batches):
        net = [Layer(w, b) for w, b in bc.value]
        acc = [(np.zeros_like(l.w), np.zeros_like(l.b)) for l in net]
        n = 0
        loss = 0.0
        for batch in _few_rows(batches):
            x = _fixed_matrix(batch.column(features), width)
            y = batch.column(label).to_numpy(zero_copy_only=False).astype(np.int64)
            grads, lsum = mlp_backward(x, y, net, output_relu)
            for k, (gw, gb) in enumerate(grads):
                acc[k][0][...] += gw
                acc[k][1][...] += gb
            n += len(y)
            loss += lsum
        if n == 0:
            return
        for k, (gw, gb) in enumerate(acc):
            rows = gw.shape[0]
            yield pa.RecordBatch.from_pydict({
                "layer": pa.array([k] * (rows + 1), pa.int32()),
                "kind": pa.array(["w"] * rows + ["b"], pa.string()),
                "i": pa.array(list(range(rows)) + [0], pa.int32()),
                "sums": pa.array([r for r in gw] + [gb], pa.list_(pa.float64())),
                "n": pa.array([n] * (rows + 1), pa.int64()),
                "loss": pa.array([loss if k == 0 else 0.0] * (rows + 1), pa.float64())})

    return df.select(features, label).mapInArrow(run, schema)


def mlp_gradient(df: DataFrame, layers: list[Layer], output_relu: bool = True, features: str = "pixels",
                 label: str = "label") -> DataFrame:
    """Mean gradient of every weight and bias as (layer, kind, i, j, grad) rows."""
    sums = mlp_gradient_sums(df, layers, output_relu, features, label)
    cells = sums.select("layer", "kind", "i", "n", F.posexplode("sums").alias("j", "s"))
    g = cells.groupBy("layer", "kind", "i", "j").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    return g.select("layer", "kind", "i", F.col("j").cast("int").alias("j"),
                    (F.col("s") / F.col("n")).alias("grad"))
