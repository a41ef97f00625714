"""Species prediction, synchronous training and the evaluation of all saved image models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gradeline.functions.hashing import hash_key
from gradeline.operators import models, newton, saved_models
from gradeline.operators import sampling as ranks
from gradeline.plans import flowers, logistic, mlp, sampling, training
from gradeline.sources.tables import read_table

from .conftest import data_dir


def test_newton_units_have_no_gradient_left(spark):
    # made-up rows: class 1 lies right of the others, with some overlap
    rng = np.random.default_rng(1)
    label = np.arange(90) % 3
    x = rng.normal(size=(90, 2)) + np.where(label == 1, 2.0, 0.0)[:, None]
    rows = spark.createDataFrame([(v.tolist(), int(c)) for v, c in zip(x, label)], "features array<double>, label int")
    units = newton.fit_one_vs_rest(rows, [0, 1, 2], 2, penalty=0.01)
    wide = np.hstack([x, np.ones((90, 1))])
    for c, unit in units.items():
        left = wide.T @ (1 / (1 + np.exp(-wide @ unit)) - (label == c)) / 90 + 0.01 * unit
        assert np.abs(left).max() < 1e-6
    none = newton.fit_one_vs_rest(rows.limit(0), [0, 1], 2)
    assert all((u == 0).all() for u in none.values())
    assert {r.prediction for r in newton.most_likely_class(rows, none, 2).collect()} == {0}


def test_species_of_every_measured_flower(spark):
    root = data_dir("odd")
    samples = read_table(spark, root, "flower_samples")
    known = samples.filter(" and ".join(f"{m} is not null and not isnan({m})" for m in flowers.fl.MEASURES))
    got = flowers.predict_species(spark, root).toPandas()
    assert len(got) == known.count()
    labelled = got[got["label"].notna()]
    right = labelled["label"] == labelled["prediction"]
    assert right.mean() >= 0.85 and right[labelled["label"] == 0].mean() >= 0.95
    assert got["p"].between(0, 1).all()


def test_synchronous_steps_follow_the_assigned_batches(spark):
    root = data_dir("sf0.001")
    run = read_table(spark, root, "training_runs").filter("model = 'logistic' and mode = 'sync'").orderBy("run_id").first()
    seed, size = int(run["seed"]), run["batch_size"]
    valid = flowers._valid(spark, root)
    split = sampling.sm.train_val_split(valid, seed).filter("split = 'train'").filter(F.forall("features", lambda v: ~F.isnan(v)))
    value = np.array([r[0] for r in spark.range(5).orderBy("id").select(hash_key(F.lit(str(seed)), F.lit("0"), "id")).collect()]) / 2 ** 60 - 0.5
    m, v, losses = np.zeros(5), np.zeros(5), []
    batches = sampling.sm.assign_batches(split.drop("pos", "key"), size, seed=seed, epoch=1).orderBy("pos").toPandas()
    for t, (_, batch) in enumerate(batches.groupby("batch_id"), 1):
        x = np.hstack([np.stack(batch["features"]).astype(np.float64), np.ones((len(batch), 1))])
        y = (batch["label"] == run["target"]).to_numpy(dtype=np.float64)
        p = 1 / (1 + np.exp(-x @ value))
        losses.append(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))
        g = x.T @ (p - y) / len(y)
        if run["optimizer"] == "sgd":
            value = value - run["lr"] * g
            continue
        if run["optimizer"] == "adamw":
            value = value * (1 - 0.0001 * run["lr"])
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        value = value - run["lr"] * (m / (1 - 0.9 ** t)) / (np.sqrt(v / (1 - 0.999 ** t)) + 1e-5)
    got = training.train_synchronous(spark, root).filter((F.col("run_id") == run["run_id"]) & (F.col("epoch") == 1)).first()
    assert np.allclose([*got["weights"], got["bias"]], value, atol=1e-10)
    assert abs(got["train_loss"] - np.mean(losses)) < 1e-10


def test_all_saved_models_agree_with_scoring_one(spark, tmp_path, monkeypatch):
    root = data_dir("sf0.01")
    monkeypatch.setattr(saved_models, "IMAGES_PER_BLOCK", 50)
    monkeypatch.setattr(saved_models, "PARAMETERS_PER_BLOCK", 20_000)
    got = {(r.run_id, r.epoch, r.split): r for r in mlp.evaluate_image_checkpoints(spark, root, str(tmp_path)).collect()}
    cells = spark.read.parquet(str(tmp_path / "confusion"))
    run_id, epoch, _ = max(got)
    one = {(r.label, r.prediction): r.n for r in mlp.confusion_matrix(spark, root, run_id, epoch).collect()}
    all_cells = cells.filter((F.col("run_id") == run_id) & (F.col("epoch") == epoch) & (F.col("split") == "test")).collect()
    assert {(r.label, r.prediction): r.n for r in all_cells} == one and len(one) == 100
    loss = mlp.softmax_cross_entropy(spark, root, run_id, epoch).agg(F.avg("loss")).first()[0]
    row = got[(run_id, epoch, "test")]
    assert abs(row.loss - loss) < 1e-9 and row.n == sum(one.values())
    assert abs(row.accuracy * row.n / 100 - sum(n for (a, b), n in one.items() if a == b)) < 1e-6


def test_a_model_without_its_bias_is_left_out(spark):
    runs = spark.createDataFrame([("r", [], True)], "run_id string, hidden array<int>, output_relu boolean")
    rows = [("r", e, 0, kind, i, [0.5, 0.5]) for e in (1, 2) for kind, i in (("w", 0), ("w", 1), ("b", 0)) if (e, kind) != (2, "b")]
    tensors = spark.createDataFrame(rows, "run_id string, epoch int, layer int, kind string, i int, value array<double>")
    assert [r.epoch for r in saved_models.complete_models(tensors, runs, 2).collect()] == [1]


def test_a_step_of_all_runs_equals_that_of_each_alone(spark, tmp_path):
    names = ("training_runs", "checkpoint_tensors", "class_names", "flower_samples")
    tables = {name: read_table(spark, data_dir("sf0.001"), name) for name in names}
    measures = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
    tables["flower_samples"] = tables["flower_samples"].filter(" and ".join(f"not isnan({m})" for m in measures))
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    root = str(tmp_path)
    runs = {r["run_id"]: r for r in tables["training_runs"].collect()}
    rows = logistic.step_latest_checkpoints(spark, root).collect()
    assert rows and len({(r["run_id"], r["kind"], r["i"]) for r in rows}) == len(rows)
    for run_id in {r["run_id"] for r in rows if runs[r["run_id"]]["optimizer"] == "adam"}:
        ours = {(r["kind"], r["i"]): r for r in rows if r["run_id"] == run_id}
        alone = logistic.optimizer_step(spark, root, run_id, next(iter(ours.values()))["epoch"]).collect()
        assert len(alone) == len(ours) == 5
        assert all(abs(r[c] - ours[r["kind"], r["i"]][c]) < 1e-9 for r in alone for c in ("value", "m", "v", "step"))
    spark.createDataFrame([], tables["flower_samples"].schema).write.mode("overwrite").parquet(f"{root}/flower_samples.parquet")
    assert logistic.step_latest_checkpoints(spark, root).count() == 0


def test_one_outlying_id_fills_no_bucket(spark):
    ids = [*range(0, 20_000, 2), 10 ** 15, -(10 ** 15)]
    df = spark.createDataFrame([(i,) for i in ids], "sample_id long").repartition(4)
    ranked = ranks.rank_by_value(df, "sample_id", buckets=64).collect()
    assert [r["sample_id"] for r in sorted(ranked, key=lambda r: r["pos"])] == sorted(ids)
    assert sorted(r["pos"] for r in ranked) == list(range(len(ids)))
    bounds = df.agg(F.percentile_approx("sample_id", [k / 64 for k in range(1, 64)], 640)).first()[0]
    sizes = df.groupBy(ranks._bounds_up_to(F.col("sample_id"), bounds)).count().collect()
    assert max(r["count"] for r in sizes) < 2 * len(ids) / 64
