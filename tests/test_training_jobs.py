"""Training jobs over whole tables: complete results, outputs on disk, and numbers that can be recomputed."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from gradeline.plans import flowers, training
from gradeline.sources.tables import read_table

from .conftest import data_dir

ROOT = "sf0.001"


def _runs(spark, model):
    return {r["run_id"]: r for r in read_table(spark, data_dir(ROOT), "training_runs").collect() if r["model"] == model}


def test_image_runs_score_every_example(spark, tmp_path):
    root, out = data_dir(ROOT), str(tmp_path / "out")
    rows = training.train_image_classifier(spark, root, out, most_epochs=5).collect()
    counts = {r["split"]: r["count"] for r in training.image_examples(spark, root).groupBy("split").count().collect()}
    assert {r["run_id"] for r in rows} == set(_runs(spark, "mlp"))
    assert all(r["n"] == counts["val" if r["split"] == "test" else "train"] for r in rows)
    confusion = spark.read.parquet(f"{out}/confusion").groupBy("run_id", "epoch").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))).alias("right")).collect()
    right = {(r["run_id"], r["epoch"]): 100.0 * (r["right"] or 0) / r["n"] for r in confusion}
    tested = {(r["run_id"], r["epoch"]): r["accuracy"] for r in rows if r["split"] == "test"}
    assert right.keys() == tested.keys() and all(abs(right[k] - tested[k]) < 1e-9 for k in right)


def test_networks_learn_the_classes_from_most_seeds(spark, tmp_path):
    specs = {f"n{s}": training.tr.RunSpec(f"n{s}", "mlp", s, 0.001, 64, 60, [3072, 8, 10], eval_every=60, classes=10)
             for s in range(10)}
    images = training.image_examples(spark, data_dir("sf0.1"))
    result = training.tr.fit(spark, images, specs, None, str(tmp_path), save=dict.fromkeys(specs, False), log_batches=False)
    tested = result.metrics.filter("split = 'val' and epoch = 60").collect()
    assert len(tested) == 10 and sum(r["accuracy"] > 30 for r in tested) >= 5


def test_only_runs_beyond_the_limit_stop_early(spark, tmp_path):
    root, runs = data_dir(ROOT), _runs(spark, "mlp")
    rows = training.train_image_classifier(spark, root, str(tmp_path), most_epochs=21).collect()
    every = {r: run["eval_every"] for r, run in runs.items()}
    last = {r: run["epochs"] if run["epochs"] <= 21 else 21 - 21 % every[r] for r, run in runs.items()}
    expected = {(r, e, s) for r in runs for e in [*range(every[r], last[r], every[r]), last[r]] for s in ("train", "test")}
    assert {(r["run_id"], r["epoch"], r["split"]) for r in rows} == expected and len(rows) == len(expected)
    ended = spark.read.parquet(f"{tmp_path}/run_events").groupBy("run_id").agg(F.max_by("kind", "seq").alias("kind")).collect()
    assert {r["run_id"]: r["kind"] for r in ended} == {r: "finished" if run["epochs"] <= 21 else "stopped" for r, run in runs.items()}


def test_a_fitted_unit_has_the_loss_that_its_weights_give(spark):
    root = data_dir(ROOT)
    run = _runs(spark, "logistic")[min(_runs(spark, "logistic"))]
    last = training.fit_logistic(spark, root).orderBy(F.desc("epoch")).first()
    assert last["epoch"] == run["epochs"]
    specs = {run["run_id"]: training.tr.spec_from_row(run)}
    held = training.flower_examples(spark, root, specs, {run["run_id"]: run["target"]}).filter("split = 'val'").collect()
    x, y = np.array([r["features"] for r in held], float), np.array([r["y"] for r in held])
    z = x @ np.array(last["weights"][:4]) + last["weights"][4]
    loss = np.mean(np.maximum(z, 0) - z * y + np.log1p(np.exp(-np.abs(z))))
    assert abs(loss - last["val_loss"]) < 1e-6 and abs(100 * np.mean((z >= 0) == y) - last["val_accuracy"]) < 1e-9


def test_a_grid_trains_every_combination(spark):
    runs = _runs(spark, "logistic").values()
    settings = {(r["target"], r["lr"], r["seed"]) for t in runs for u in runs for r in [
        {"target": t["target"], "lr": u["lr"], "seed": v["seed"]} for v in runs]}
    rows = training.fit_run_grid(spark, data_dir(ROOT), epochs=2).collect()
    assert {(r["target"], r["lr"], r["seed"]) for r in rows} == settings and len(rows) == 4 * len(settings)


def test_trials_and_search_score_all_test_images(spark):
    root = data_dir(ROOT)
    images = training.image_examples(spark, root).filter("split = 'val'").count()
    rows = training.evaluate_trials(spark, root, epochs=1).collect()
    assert len(rows) == read_table(spark, root, "search_trials").count()
    assert all(r["n"] == images and abs(r["accuracy"] * images / 100 - round(r["accuracy"] * images / 100)) < 1e-6 for r in rows)
    found = training.architecture_search(spark, root, rounds=2, per_round=2, epochs=1, top_k=1).orderBy("rank").collect()
    assert [r["rank"] for r in found] == [1, 2, 3, 4] and {r["round"] for r in found} == {0, 1}
    assert [r["accuracy"] for r in found] == sorted((r["accuracy"] for r in found), reverse=True)


def test_quartiles_are_within_one_percent_of_their_rank(spark):
    root = data_dir("sf0.01")
    values = {}
    for r in flowers._valid(spark, root).select("label", "features").collect():
        for name, x in zip(flowers.fl.MEASURES, r["features"], strict=True):
            if not np.isnan(x):
                values.setdefault((r["label"], name), []).append(x)
    rows = flowers.approx_feature_quantiles(spark, root).collect()
    assert {(r["label"], r["measure"]): r["n"] for r in rows} == {k: len(v) for k, v in values.items()}
    for r in rows:
        found = np.array(values[r["label"], r["measure"]])
        for q in (25, 50, 75):
            low, high = (found < r[f"q{q}"]).sum(), (found <= r[f"q{q}"]).sum()
            assert low - 0.01 * r["n"] - 1 <= q / 100 * r["n"] <= high + 0.01 * r["n"] + 1
