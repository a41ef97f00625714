"""Whitening of embeddings by the covariance of all vectors.

Entries are put on a grid of 1/64 as whole numbers, so that every sum is exact and
doesn't depend on how rows are spread. Tasks add up the squares of each centred
dimension and of each sum of two centred dimensions. By polarisation, the variance of
a sum less the two single variances is twice the covariance. Only these few sums per
pair of dimensions reach the driver, where the eigenvectors of the covariance are
found. Projections on them, divided by their standard deviation, are white.

A vector is left out if it is null, holds an entry that is null, not finite or 2**40
or more in size, or has another length than most vectors (of equally common lengths, the
longest counts). Repeated vectors count each time. Directions in which the vectors
don't vary are no components. Without vectors there are no components and no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeline.llm.storage import stored

GRID = 64
#: Added to every whole number.
OFFSET = 1_000_000
LARGEST = 2.0 ** 40
COMPONENTS = 32
#: Vectors handled at a time, so that the sums of all pairs stay small.
ROWS = 2048
#: Part of the variance below which a direction is rounding.
LEAST_SHARE = 1e-13


@dataclass(frozen=True)
class Whitening:
    """Number of vectors, sum of every dimension, and the components by falling variance."""

    n: int
    totals: list[int]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def grid_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Usable vectors as rows of whole numbers, one matrix per length and up to ``ROWS`` rows, with their places."""
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for size in sorted(set(sizes.tolist()) - {0}):
        rows = np.flatnonzero(sizes == size)
        for k in range(0, len(rows), ROWS):
            part = rows[k:k + ROWS]
            values = flat[starts[part][:, None] + np.arange(size)]
            good = (np.abs(values) < LARGEST).all(axis=1)
            yield part[good], np.floor(values[good] * GRID).astype(np.int64) + OFFSET


def _exact(values: np.ndarray, terms: int) -> np.ndarray:
    """``values`` as doubles if ``terms`` squares of sums of two of them add up exactly, else as Python integers."""
    peak = int(np.abs(values).max(initial=0))
    return values.astype(np.float64 if 4 * peak * peak * terms < 2 ** 53 else object)


def _whole(values: np.ndarray) -> list[int]:
    return [int(v) for v in values]


def _dimension_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, sums = {}, {}
    for batch in batches:
        for _, x in grid_vectors(batch.column(0)):
            size = x.shape[1]
            counts[size] = counts.get(size, 0) + len(x)
            sums[size] = sums.get(size, 0) + x.sum(axis=0).astype(object)
    for size, n in counts.items():
        yield pa.record_batch({"size": pa.array([size] * size, pa.int32()), "i": pa.array(range(size), pa.int32()),
                               "n": pa.array([n] * size, pa.int64()), "total": pa.array(_whole(sums[size]), pa.decimal128(38))})


def squares(x: np.ndarray) -> np.ndarray:
    """Sums of squares over all rows: of each column, then of each sum of two columns, in order of both."""
    x = _exact(np.ascontiguousarray(x.T), len(x))
    parts = [(x * x).sum(axis=1)]
    for k in range(len(x) - 1):
        both = x[k + 1:] + x[k]
        parts.append((both * both).sum(axis=1))
    return np.concatenate(parts)


def _pair_sums(centre: np.ndarray):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            for _, x in grid_vectors(batch.column(0)):
                if x.shape[1] == len(centre) and len(x):
                    new = np.array(_whole(squares(x - centre)), dtype=object)
                    sums = new if sums is None else sums + new
        if sums is not None:
            yield pa.record_batch({"place": pa.array(range(len(sums)), pa.int32()), "total": pa.array(_whole(sums), pa.decimal128(38))})

    return add


def covariance(n: int, rest: list[int], sums: list[int]) -> np.ndarray:
    """The covariance from exact sums of squares; ``rest`` is the sum of each centred dimension."""
    size = len(rest)
    single = [n * sums[k] - rest[k] ** 2 for k in range(size)]
    result = np.diag([v / n ** 2 for v in single])
    place = size
    for i in range(size):
        for j in range(i + 1, size):
            both = n * sums[place] - (rest[i] + rest[j]) ** 2
            result[i, j] = result[j, i] = (both - single[i] - single[j]) / (2 * n ** 2)
            place += 1
    return result


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """The components of all vectors of ``column``, at most ``components``; None without vectors."""
    only = vectors.select(F.col(column).alias("vector"))
    sums = stored(only.mapInArrow(_dimension_sums, "size int, i int, n bigint, total decimal(38,0)").groupBy("size", "i").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")), "dimension-sums")
    top = sums.where("i = 0").orderBy(F.desc("n"), F.desc("size")).first()
    if top is None:
        return None
    n = int(top["n"])
    totals = [int(r["total"]) for r in sums.where(F.col("size") == top["size"]).orderBy("i").collect()]
    centre = [round(t / n) for t in totals]
    found = only.mapInArrow(_pair_sums(np.array(centre, dtype=np.int64)), "place int, total decimal(38,0)").groupBy("place").agg(
        F.sum("total").alias("total")).orderBy("place").collect()
    matrix = covariance(n, [t - n * c for t, c in zip(totals, centre, strict=True)], [int(r["total"]) for r in found])
    variances, axes = np.linalg.eigh(matrix)
    trace = float(np.trace(matrix))
    order = [k for k in np.argsort(variances)[::-1][:components] if variances[k] > LEAST_SHARE * trace]
    axes = axes[:, order]
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(order))])
    return Whitening(n, totals, axes, variances[order], variances[order] / trace if trace else variances[order])


def project(x: np.ndarray, model: Whitening) -> tuple[np.ndarray, list[int]]:
    """Whitened rows, and the squared distance of each row from the mean, times ``n**2``."""
    centre = np.array([round(t / model.n) for t in model.totals], dtype=np.int64)
    rest = np.array([t - model.n * int(c) for t, c in zip(model.totals, centre, strict=True)], dtype=object)
    near = x - centre
    white = (near - (rest / model.n).astype(np.float64)) @ model.axes / np.sqrt(model.variances)
    # At most n/2 is left of a centred sum.
    far = model.n * (int(np.abs(near).max(initial=0)) + 1)
    kind = np.int64 if far * far * len(rest) < 2 ** 63 else object
    apart = near.astype(kind) * model.n - rest.astype(kind)
    return white, _whole((apart * apart).sum(axis=1))


def whiten(vectors: DataFrame, model: Whitening | None, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Per usable vector: ``key``, ``deviation`` (see ``project``) and ``whitened``, one value per component."""
    schema = f"key {vectors.schema[key].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    rows = vectors.select(F.col(key).alias("key"), F.col(column).alias("vector"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in grid_vectors(batch.column(1)):
                if model and x.shape[1] == len(model.totals):
                    white, apart = project(x, model)
                    ends = pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32())
                    yield pa.record_batch({"key": batch.column(0).take(pa.array(rows)), "deviation": pa.array(apart, pa.decimal128(38)),
                                           "whitened": pa.ListArray.from_arrays(ends, pa.array(white.ravel()))})

    return rows.mapInArrow(apply, schema).withColumnRenamed("key", key)


def identity_error(vectors: DataFrame, model: Whitening | None, column: str = "embedding") -> float:
    """The largest entry of the whitened vectors' covariance less the identity, measured over all vectors."""
    if model is None or not len(model.variances):
        return 0.0
    k = len(model.variances)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((k + 1, k))
        for batch in batches:
            for _, x in grid_vectors(batch.column(0)):
                if x.shape[1] == len(model.totals):
                    white, _ = project(x, model)
                    sums[:k] += white.T @ white
                    sums[k] += white.sum(axis=0)
        yield pa.record_batch({"place": pa.array(range(sums.size), pa.int32()), "total": pa.array(sums.ravel())})

    found = vectors.select(F.col(column).alias("vector")).mapInArrow(add, "place int, total double").groupBy("place").agg(
        F.sum("total").alias("total")).orderBy("place").collect()
    sums = np.array([r["total"] for r in found]).reshape(k + 1, k) / model.n
    return float(np.abs(sums[:k] - np.outer(sums[k], sums[k]) - np.eye(k)).max())
