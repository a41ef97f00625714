"""Networks fitted over a whole table at once by L-BFGS.

Every evaluation is one pass over the rows. Each task adds up the gradient of
its own partition, Spark adds these sums block by block, and the driver gets
one vector as long as the model. No task ever holds another one's rows, and how the
rows are spread changes results by rounding only. The direction of a step comes from the
last few changes of the gradient (Nocedal 1980); a step that doesn't lower the loss
enough is shortened.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeline.operators import training as tr

#: Parameters whose sums one row carries.
BLOCK = 4096
#: Rows that a task multiplies at a time.
ROWS = 256
MEMORY = 10


def _gradient_sums(value: np.ndarray, widths: list[int], output_relu: bool):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, loss, total = 0, 0.0, np.zeros(len(value))
        layers = tr.unflatten(value, widths)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                x = part.column("features").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, widths[0])
                mean, grads = tr.gradients(x, part.column("label").to_numpy().astype(np.int64), layers, "mlp", output_relu)
                n, loss, total = n + len(x), loss + mean * len(x), total + tr.flatten(grads) * len(x)
        if n:
            parts = [total[k:k + BLOCK] for k in range(0, len(total), BLOCK)]
            yield pa.record_batch({"block": pa.array(range(len(parts)), pa.int32()), "n": pa.array([n] * len(parts), pa.int64()),
                                   "loss": pa.array([loss] * len(parts)), "total": pa.array(parts, pa.list_(pa.float64()))})

    return add


def _add_blocks(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, loss, total = 0, 0.0, 0.0
    for batch in batches:
        for row in range(batch.num_rows):
            n, loss = n + batch.column("n")[row].as_py(), loss + batch.column("loss")[row].as_py()
            total = total + batch.column("total")[row].values.to_numpy()
    yield pa.record_batch({"block": pa.array([key[0].as_py()], pa.int32()), "n": pa.array([n], pa.int64()),
                           "loss": pa.array([loss]), "total": pa.array([total], pa.list_(pa.float64()))})


def mean_gradient(examples: DataFrame, value: np.ndarray, widths: list[int], output_relu: bool = False) -> tuple[float, np.ndarray]:
    """Mean softmax cross-entropy of a network over all ``examples`` (features, label), and its gradient."""
    schema = "block int, n bigint, loss double, total array<double>"
    found = (examples.select("features", "label").mapInArrow(_gradient_sums(value, widths, output_relu), schema)
             .groupBy("block").applyInArrow(_add_blocks, schema).collect())
    if not found:
        return 0.0, np.zeros(len(value))
    parts = sorted(found, key=lambda r: r["block"])
    return parts[0]["loss"] / parts[0]["n"], np.concatenate([r["total"] for r in parts]) / parts[0]["n"]


def direction(gradient: np.ndarray, changes: deque) -> np.ndarray:
    """The L-BFGS step from the last changes (of the parameters, of the gradient)."""
    q, shares = gradient.copy(), []
    for s, y in reversed(changes):
        shares.append(s @ q / (y @ s))
        q -= shares[-1] * y
    if changes:
        s, y = changes[-1]
        q *= (s @ y) / (y @ y)
    else:
        q /= max(1.0, np.linalg.norm(q))
    for (s, y), share in zip(changes, reversed(shares), strict=True):
        q += s * (share - y @ q / (y @ s))
    return -q


def minimize(loss_of: Callable[[np.ndarray], tuple[float, np.ndarray]], value: np.ndarray, rounds: int,
             tolerance: float = 1e-4) -> np.ndarray:
    """Lower a function, given with its gradient, in at most ``rounds`` steps."""
    loss, gradient = loss_of(value)
    changes: deque = deque(maxlen=MEMORY)
    for _ in range(rounds):
        if np.abs(gradient).max() < tolerance:
            break
        step = direction(gradient, changes)
        slope, size = float(gradient @ step), 1.0
        while True:
            new = value + size * step
            new_loss, new_gradient = loss_of(new)
            if new_loss <= loss + 1e-4 * size * slope:
                break
            size /= 4
            if size < 1e-6:
                return value
        if (new - value) @ (new_gradient - gradient) > 1e-12:
            changes.append((new - value, new_gradient - gradient))
        value, loss, gradient = new, new_loss, new_gradient
    return value


def fit_network(examples: DataFrame, widths: list[int], seed: int = 0, rounds: int = 40, penalty: float = 1e-3,
                output_relu: bool = False) -> np.ndarray:
    """Parameters of a ReLU network that learned from all ``examples`` (features, label) together.

    The squared size of the parameters is penalised. A table without rows gives the start values.
    """
    start = tr.initial_state(tr.RunSpec("full-batch", "mlp", seed, 0.0, 0, 0, widths))[0]
    if examples.isEmpty():
        return start

    def loss_of(value: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = mean_gradient(examples, value, widths, output_relu)
        return loss + penalty / 2 * float(value @ value), gradient + penalty * value

    return minimize(loss_of, start, rounds)
