"""Scoring many saved networks on many images, block by block.

Models and images are both dealt to blocks of bounded size, and every task
scores one block of models on one block of images. Only counts and loss sums
per class pair leave a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeline.operators.images import rgb_rows

# Most images in a block, and blocks for each core when there are fewer.
IMAGES_PER_BLOCK, TASKS_PER_CORE = 16_384, 4
# Images and units of a layer that are multiplied at a time.
IMAGES_AT_A_TIME, UNITS_AT_A_TIME = 512, 1_024
# Examples in a block, models in a pack, and examples multiplied at a time for logistic units.
EXAMPLES_PER_BLOCK, UNITS_PER_PACK, ROWS = 200_000, 2_000, 1_000
PARAMETERS_PER_BLOCK = 16_000_000
COUNTS_SCHEMA = "run_id string, epoch int, split string, label int, prediction int, n bigint, loss double"
COUNTS = pa.schema([("run_id", pa.string()), ("epoch", pa.int32()), ("split", pa.string()), ("label", pa.int32()),
                    ("prediction", pa.int32()), ("n", pa.int64()), ("loss", pa.float64())])


def complete_models(tensors: DataFrame, runs: DataFrame, inputs: int) -> DataFrame:
    """(run_id, epoch, output_relu, parameters) of the runs' saved models that lack no weight or bias row."""
    hidden = F.coalesce("hidden", F.array().cast("array<int>"))
    rows = F.lit(inputs) + F.aggregate(hidden, F.lit(0), lambda total, n: total + n) + F.size(hidden) + 1
    wanted = runs.select("run_id", F.coalesce("output_relu", F.lit(True)).alias("output_relu"), rows.alias("_rows"))
    found = tensors.groupBy("run_id", "epoch").agg(F.count_distinct("layer", "kind", "i").alias("_found"),
                                                   F.sum(F.size("value")).alias("parameters"))
    return found.join(wanted, "run_id").filter(F.col("_found") == F.col("_rows")).drop("_found", "_rows")


def confusion_of_models(images: DataFrame, tensors: DataFrame, models: DataFrame) -> DataFrame:
    """Images and summed loss per model, split, label and prediction; pairs that don't occur are left out.

    ``images`` is (origin, split, label) with the columns of a decoded image,
    ``models`` the result of :func:`complete_models`.
    """
    n_images, tasks = images.count(), TASKS_PER_CORE * images.sparkSession.sparkContext.defaultParallelism
    size = models.agg(F.sum("parameters")).first()[0] or 0
    packs = -(-size // PARAMETERS_PER_BLOCK) or 1
    blocks = max(-(-n_images // IMAGES_PER_BLOCK), min(-(-n_images // IMAGES_AT_A_TIME), -(-tasks // packs))) or 1

    def every(n: int, name: str):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    left = rgb_rows(images, ["origin", "split", "label"]).select(
        "split", "label", "rgb", F.pmod(F.xxhash64("origin"), F.lit(blocks)).cast("int").alias("block"), every(packs, "pack"))
    layers = tensors.join(models.select("run_id", "epoch", "output_relu"), ["run_id", "epoch"]).groupBy(
        "run_id", "epoch", "output_relu").agg(F.sort_array(F.collect_list(F.struct("layer", "kind", "i", "value"))).alias("rows"))
    right = layers.select(
        "run_id", "epoch", "output_relu", F.pmod(F.xxhash64("run_id", "epoch"), F.lit(packs)).cast("int").alias("pack"),
        F.transform(F.filter("rows", lambda r: r["kind"] == "b"), lambda r: F.size(r["value"])).alias("widths"),
        F.flatten(F.transform("rows", lambda r: r["value"])).alias("parameters")).select("*", every(blocks, "block"))

    def score(pictures: pa.Table, saved: pa.Table) -> pa.Table:
        found = [COUNTS.empty_table()]
        if pictures.num_rows and saved.num_rows:
            pixels = np.frombuffer(b"".join(pictures.column("rgb").to_pylist()), dtype=np.uint8).reshape(pictures.num_rows, -1)
            label, split = pictures.column("label").to_numpy().astype(np.int64), pictures.column("split").to_numpy()
            alike: dict[tuple, list] = {}
            for k, (widths, relu) in enumerate(zip(saved.column("widths").to_pylist(), saved.column("output_relu").to_pylist())):
                alike.setdefault((*widths, relu), []).append(k)
            for (*widths, relu), places in alike.items():
                step = max(1, UNITS_AT_A_TIME // max(widths))
                for start in range(0, len(places), step):
                    found.append(_confusion(pixels, label, split, saved.take(places[start:start + step]), widths, relu))
        return pa.concat_tables(found)

    found = left.groupBy("block", "pack").cogroup(right.groupBy("block", "pack")).applyInArrow(score, COUNTS_SCHEMA)
    return found.groupBy("run_id", "epoch", "split", "label", "prediction").agg(F.sum("n").alias("n"), F.sum("loss").alias("loss"))


def _confusion(pixels: np.ndarray, label: np.ndarray, split: np.ndarray, saved: pa.Table, widths: list, relu: bool) -> pa.Table:
    """Confusion counts and loss sums of networks of one shape, multiplied side by side.

    Arrays are (model, unit, image), so that all first layers are one matrix.
    """
    flat = saved.column("parameters").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(saved.num_rows, -1)
    layers, at, inputs = [], 0, pixels.shape[1]
    for width in widths:
        end = at + width * (inputs + 1)
        bias, weights = np.split(flat[:, at:end].astype(np.float64), [width], axis=1)
        layers.append((np.ascontiguousarray(weights.reshape(-1, inputs, width).transpose(0, 2, 1)), bias[:, :, None]))
        at, inputs = end, width
    if at != flat.shape[1]:
        raise ValueError(f"expected {at} parameters of a network, found {flat.shape[1]}")
    names, part_of = np.unique(split, return_inverse=True)
    shape = (saved.num_rows, len(names), widths[-1], widths[-1])
    count, total = np.zeros(np.prod(shape), dtype=np.int64), np.zeros(np.prod(shape))
    for start in range(0, len(label), IMAGES_AT_A_TIME):
        part = slice(start, start + IMAGES_AT_A_TIME)
        h, y = (pixels[part] / np.float32(255)).astype(np.float64).T, label[part]
        for k, (weights, bias) in enumerate(layers):
            h = np.matmul(weights, h) if k else (weights.reshape(-1, len(h)) @ h).reshape(*weights.shape[:2], -1)
            h += bias
            if relu or k < len(layers) - 1:
                np.maximum(h, 0, out=h)
        top = h.max(axis=1)
        loss = np.log(np.exp(h - top[:, None]).sum(axis=1)) + top - h[:, y, np.arange(len(y))]
        cell = np.ravel_multi_index((np.arange(len(h))[:, None], part_of[part], y, h.argmax(axis=1)), shape).ravel()
        count += np.bincount(cell, minlength=len(count))
        total += np.bincount(cell, loss.ravel(), minlength=len(count))
    cells = np.flatnonzero(count)
    model, name, actual, prediction = np.unravel_index(cells, shape)
    return pa.table([saved.column("run_id").take(pa.array(model)), saved.column("epoch").take(pa.array(model)), pa.array(names[name], pa.string()),
                     actual, prediction, count[cells], total[cells]], names=COUNTS.names).cast(COUNTS)


def complete_units(tensors: DataFrame, width: int) -> DataFrame:
    """Parameters of each run's latest logistic checkpoint that has all ``width`` weights and the bias.

    One row per parameter: run_id, epoch, kind, i, and value, m, v in double with their step.
    """
    ours = (F.col("layer") == 0) & (((F.col("kind") == "w") & F.col("i").between(0, width - 1)) |
                                    ((F.col("kind") == "b") & (F.col("i") == 0)))
    saved = tensors.filter(ours & (F.size("value") > 0))
    latest = (saved.groupBy("run_id", "epoch").agg(F.count_distinct("kind", "i").alias("n")).filter(F.col("n") == width + 1)
              .groupBy("run_id").agg(F.max("epoch").alias("epoch")))
    first = [F.col(c)[0].cast("double").alias(c) for c in ("value", "m", "v")]
    return saved.join(latest, ["run_id", "epoch"]).select("run_id", "epoch", "kind", "i", *first, "step")


def gradients_of_units(examples: DataFrame, units: DataFrame, width: int) -> DataFrame:
    """Mean gradient of every logistic unit over all examples, per parameter, with the mean loss.

    ``examples`` is (features, label), ``units`` (run_id, target, unit) with the
    weights, then the bias. Equal examples are multiplied once. Examples are dealt to
    blocks and units to packs, and a task sees one of each.
    """
    counted = examples.groupBy("features", "label").agg(F.count(F.lit(1)).alias("n"))
    blocks, packs = -(-counted.count() // EXAMPLES_PER_BLOCK) or 1, -(-units.count() // UNITS_PER_PACK) or 1

    def every(n: int, name: str):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    left = counted.select("*", F.pmod(F.xxhash64("features", "label"), F.lit(blocks)).cast("int").alias("block"), every(packs, "pack"))
    right = units.select("*", F.pmod(F.xxhash64("run_id"), F.lit(packs)).cast("int").alias("pack"), every(blocks, "block"))

    def score(rows: pa.Table, models: pa.Table) -> pa.Table:
        w = np.array(models.column("unit").to_pylist(), dtype=np.float64).reshape(-1, width + 1).T
        target, loss, sums = models.column("target").to_numpy(), np.zeros(w.shape[1]), np.zeros_like(w)
        x = np.array(rows.column("features").to_pylist(), dtype=np.float64).reshape(-1, width)
        x, label, n = np.hstack([x, np.ones((len(x), 1))]), rows.column("label").to_numpy(), rows.column("n").to_numpy()
        for start in range(0, len(x), ROWS):
            part = slice(start, start + ROWS)
            z, y = x[part] @ w, label[part, None] == target
            loss += n[part] @ (np.maximum(z, 0) - z * y + np.log1p(np.exp(-np.abs(z))))
            with np.errstate(over="ignore"):
                sums += x[part].T @ ((1 / (1 + np.exp(-z)) - y) * n[part, None])
        return pa.table({"run_id": models.column("run_id"), "n": pa.array([int(n.sum())] * len(loss), pa.int64()),
                         "loss": pa.array(loss), "sums": pa.array(list(sums.T), pa.list_(pa.float64()))})

    found = left.groupBy("block", "pack").cogroup(right.groupBy("block", "pack")).applyInArrow(
        score, "run_id string, n bigint, loss double, sums array<double>")
    total = found.groupBy("run_id").agg(F.sum("n").alias("n"), F.sum("loss").alias("loss"),
                                        *[F.sum(F.col("sums")[k]).alias(f"g{k}") for k in range(width + 1)]).filter("n > 0")
    each = [F.struct(F.lit("b" if k == width else "w").alias("kind"), F.lit(k % width).alias("i"), (F.col(f"g{k}") / F.col("n")).alias("grad"))
            for k in range(width + 1)]
    return total.select("run_id", (F.col("loss") / F.col("n")).alias("loss"), F.inline(F.array(*each)))
