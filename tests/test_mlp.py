"""Multilayer scoring, argmax, losses, confusion counts and gradients against NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gradeline.operators import models as md
from gradeline.operators import scoring as sc
from gradeline.operators.models import Layer
from gradeline.plans import images as imgplans
from gradeline.plans import mlp
from gradeline.sources.tables import read_table

from .conftest import data_dir

ROOT = "sf0.01"


def test_rows_are_scored_a_few_at_a_time():
    batch = pa.record_batch({"i": pa.array(range(2 * sc.ROWS + 1))})
    parts = list(sc._few_rows([batch, batch.slice(0, 0)]))
    assert [p.num_rows for p in parts] == [sc.ROWS, sc.ROWS, 1]
    assert pa.Table.from_batches(parts).column("i").to_pylist() == list(range(2 * sc.ROWS + 1))


def _numpy_model(spark, root):
    tensors = read_table(spark, root, "checkpoint_tensors")
    runs = read_table(spark, root, "training_runs")
    run_id, epoch = md.pick_checkpoint(tensors, runs, "mlp")
    rows = tensors.filter((F.col("run_id") == run_id) & (F.col("epoch") == epoch)).collect()
    relu = md.run_config(runs, run_id)["output_relu"]
    layers = []
    for k in sorted({r["layer"] for r in rows}):
        ws = {r["i"]: r["value"] for r in rows if r["layer"] == k and r["kind"] == "w"}
        b = [r["value"] for r in rows if r["layer"] == k and r["kind"] == "b"][0]
        w = np.array([ws[i] for i in range(len(ws))], dtype=np.float64)
        layers.append((w, np.array(b, dtype=np.float64)))
    return layers, relu


def _forward(x, layers, relu):
    h = x
    for k, (w, b) in enumerate(layers):
        h = h @ w + b
        if k < len(layers) - 1 or relu:
            h = np.maximum(h, 0)
    return h


@pytest.fixture(scope="module")
def setup(spark):
    root = data_dir(ROOT)
    layers, relu = _numpy_model(spark, root)
    ex = imgplans.labelled_examples(spark, root).collect()
    return root, layers, relu, ex


def test_scores_argmax_and_loss(spark, setup):
    root, layers, relu, ex = setup
    test = {r["origin"]: r for r in ex if r["split"] == "test"}
    scored = {r["origin"]: r for r in mlp.score_mlp(spark, root).collect()}
    preds = {r["origin"]: r for r in mlp.classify_argmax(spark, root).collect()}
    losses = {r["origin"]: r for r in mlp.softmax_cross_entropy(spark, root).collect()}
    assert set(scored) == set(test) == set(preds) == set(losses)
    for o, r in test.items():
        out = _forward(np.array(r["pixels"], dtype=np.float64)[None, :], layers, relu)[0]
        assert np.allclose(scored[o]["outputs"], out, atol=1e-9)
        assert preds[o]["prediction"] == int(np.argmax(out))
        lse = np.log(np.exp(out - out.max()).sum()) + out.max()
        assert abs(losses[o]["loss"] - (lse - out[r["label"]])) < 1e-9


def test_confusion_cells_sum_to_examples(spark, setup):
    root, _, _, ex = setup
    cm = mlp.confusion_matrix(spark, root).collect()
    assert len(cm) == 100
    assert sum(r["n"] for r in cm) == sum(1 for r in ex if r["split"] == "test")


def test_gradient_matches_numpy_and_finite_differences(spark, setup):
    root, layers, relu, ex = setup
    train = [r for r in ex if r["split"] == "train"]
    x = np.array([r["pixels"] for r in train], dtype=np.float64)
    y = np.array([r["label"] for r in train])
    got = {(r["layer"], r["kind"], r["i"], r["j"]): r["grad"] for r in mlp.mlp_gradient(spark, root).collect()}
    net = [Layer(w, b) for w, b in layers]
    grads, _ = sc.mlp_backward(x, y, net, relu)
    for k, (gw, gb) in enumerate(grads):
        assert np.allclose([got[(k, "w", i, j)] for i in range(gw.shape[0]) for j in range(gw.shape[1])],
                           (gw / len(y)).reshape(-1), atol=1e-9)
        assert np.allclose([got[(k, "b", 0, j)] for j in range(len(gb))], gb / len(y), atol=1e-9)

    def loss(ls):
        out = _forward(x, [(l.w, l.b) for l in ls], relu)
        mx = out.max(axis=1, keepdims=True)
        return float(np.mean(np.log(np.exp(out - mx).sum(axis=1)) + mx[:, 0] - out[np.arange(len(y)), y]))
    eps = 1e-6
    for k, (i, j) in [(len(net) - 1, (0, 0)), (0, (100, 1))]:
        plus = [Layer(l.w.copy(), l.b.copy()) for l in net]
        minus = [Layer(l.w.copy(), l.b.copy()) for l in net]
        plus[k].w[i, j] += eps
        minus[k].w[i, j] -= eps
        fd = (loss(plus) - loss(minus)) / (2 * eps)
        assert abs(fd - got[(k, "w", i, j)]) < 1e-5


def test_output_relu_example():
    z = np.array([[-3.0, -1.0, -2.0]])
    net = [Layer(np.eye(3), np.zeros(3))]
    with_relu = sc.mlp_forward(z, net, True)[0]
    without = sc.mlp_forward(z, net, False)[0]
    assert int(np.argmax(with_relu)) == 0 and int(np.argmax(without)) == 1
    lse = lambda a: np.log(np.exp(a - a.max()).sum()) + a.max()
    assert abs(lse(with_relu) - with_relu[1] - 1.098612) < 1e-6
    assert abs(lse(without) - without[1] - 0.407606) < 1e-6
