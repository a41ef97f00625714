"""Jobs that score the flower rows with a saved logistic checkpoint.

Unless given, the checkpoint is the default one: the smallest logistic
run_id that has saved tensors, at its latest saved epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.functions.math import bce_from_logit, sigmoid, threshold_prediction
from gradeline.operators import evaluation as ev
from gradeline.operators import flowers as fl
from gradeline.operators import models as md
from gradeline.operators import sampling as sm
from gradeline.operators import saved_models as sv
from gradeline.operators import scoring as sc
from gradeline.operators.training import ADAMW_DECAY
from gradeline.plans.flowers import _valid
from gradeline.sources.tables import read_table

# Largest number of checkpoints scored together through a broadcast join.
MAX_BROADCAST_MODELS = 100_000


def _checkpoint(spark, root, run_id, epoch):
    tensors = read_table(spark, root, "checkpoint_tensors")
    runs = read_table(spark, root, "training_runs")
    if run_id is None:
        run_id, latest = md.pick_checkpoint(tensors, runs, "logistic")
        epoch = latest if epoch is None else epoch
    return tensors, md.run_config(runs, run_id), run_id, epoch


def scored_rows(spark: SparkSession, root: str, run_id=None, epoch=None) -> tuple[DataFrame, object]:
    """Valid rows with y, z, p, prediction, is_correct and loss under one checkpoint."""
    tensors, run, run_id, epoch = _checkpoint(spark, root, run_id, epoch)
    w, b = md.load_logistic(tensors, run_id, epoch)
    valid = _valid(spark, root).withColumn("y", (F.col("label") == F.lit(run["target"])).cast("int"))
    scored = sc.binary_cross_entropy(sc.classify_threshold(sc.score_logistic(valid, w, b)))
    return scored, run


def score_logistic(spark: SparkSession, root: str, run_id=None, epoch=None) -> DataFrame:
    """Logit and probability of every valid row."""
    return scored_rows(spark, root, run_id, epoch)[0].select("sample_id", "z", "p")


def classify_threshold(spark: SparkSession, root: str, run_id=None, epoch=None) -> DataFrame:
    """Prediction at probability one half and whether it matches the run's target."""
    return scored_rows(spark, root, run_id, epoch)[0].select("sample_id", "p", "y", "prediction", "is_correct")


def binary_cross_entropy(spark: SparkSession, root: str, run_id=None, epoch=None) -> DataFrame:
    """Per-row binary cross-entropy of the checkpoint."""
    return scored_rows(spark, root, run_id, epoch)[0].select("sample_id", "y", "loss")


def _with_run_split(scored: DataFrame, run) -> DataFrame:
    return sm.train_val_split(scored, str(int(run["seed"])), 0.8).drop("pos", "key")


def accuracy_by_split(spark: SparkSession, root: str, run_id=None, epoch=None) -> DataFrame:
    """n, correct and accuracy in percent on the run-seeded train and validation splits."""
    scored, run = scored_rows(spark, root, run_id, epoch)
    names = spark.createDataFrame([("train",), ("val",)], "split string")
    return ev.accuracy_over(_with_run_split(scored, run), names, ["split"])


def outcome_scatter(spark: SparkSession, root: str, run_id=None, epoch=None) -> DataFrame:
    """Pair points tagged correct or incorrect, by run-seeded split."""
    scored, run = scored_rows(spark, root, run_id, epoch)
    rows = fl.features_to_columns(_with_run_split(scored, run)).withColumn("target", F.lit(run["target"]))
    return fl.feature_pairs(rows, keep=["sample_id", "split", "target", "is_correct"], skip_null=False)


def logistic_gradient(spark: SparkSession, root: str, run_id=None, epoch=None) -> DataFrame:
    """Mean gradient of every weight and the bias, with the mean loss, over the valid rows."""
    scored, _ = scored_rows(spark, root, run_id, epoch)
    return ev.logistic_gradient(scored)


def optimizer_step(spark: SparkSession, root: str, run_id=None, epoch=None) -> DataFrame:
    """One Adam step of the checkpoint's parameters with the gradient over the valid rows."""
    tensors, run, run_id, epoch = _checkpoint(spark, root, run_id, epoch)
    grads = logistic_gradient(spark, root, run_id, epoch).select("kind", "i", "grad")
    params = md.checkpoint_rows(tensors, run_id, epoch).filter(F.col("layer") == 0).select(
        "kind", "i", F.col("value")[0].cast("double").alias("value"), F.col("m")[0].cast("double").alias("m"),
        F.col("v")[0].cast("double").alias("v"), "step")
    return ev.adam_update(params, F.broadcast(grads), float(run["lr"]), ["kind", "i"])


def step_latest_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """One optimizer step of every logistic run's latest complete checkpoint, with the gradient over all flowers.

    Parameters stay in tables and meet their gradients in a join. Rows with a NaN measure are left out.
    """
    width = len(fl.MEASURES)
    runs = read_table(spark, root, "training_runs").filter("model = 'logistic' and target is not null")
    params = sv.complete_units(read_table(spark, root, "checkpoint_tensors"), width).join(
        runs.select("run_id", "target", "lr", "optimizer"), "run_id").checkpoint()
    places = [F.max(F.when((F.col("kind") == kind) & (F.col("i") == i), F.col("value")))
              for kind, i in [*(("w", k) for k in range(width)), ("b", 0)]]
    units = params.groupBy("run_id", "target").agg(F.array(*places).alias("unit"))
    flowers = _valid(spark, root).filter(F.forall("features", lambda x: ~F.isnan(x))).select("features", "label")
    key = ["run_id", "kind", "i"]
    grads = sv.gradients_of_units(flowers, units, width).checkpoint()
    moved = [ev.adam_update(params.filter(F.col("optimizer") == name), grads, "lr", key, optimizer=name, weight_decay=ADAMW_DECAY)
             for name in ("adam", "adamw", "sgd")]
    after = moved[0].unionByName(moved[1]).unionByName(moved[2])
    return after.join(params.select(*key, "epoch"), key).join(grads.select(*key, "loss"), key).select(
        "run_id", "epoch", "kind", "i", "value", "m", "v", "step", "loss")


def logistic_models(tensors: DataFrame) -> DataFrame:
    """One row per logistic checkpoint (run_id, epoch) with w0..w3 and b as doubles."""
    v = F.col("value")[0].cast("double")
    aggs = [F.max(F.when((F.col("kind") == "w") & (F.col("i") == i), v)).alias(f"w{i}") for i in range(4)]
    aggs.append(F.max(F.when(F.col("kind") == "b", v)).alias("b"))
    return tensors.filter(F.col("layer") == 0).groupBy("run_id", "epoch").agg(*aggs)


def evaluate_epochs(spark: SparkSession, root: str, run_id=None, every=None) -> DataFrame:
    """Accuracy and mean loss on both splits of each saved epoch divisible by ``every``.

    The run's checkpoints form a small table (one row per saved epoch); it is
    broadcast and equi-joined on run_id, so the data is scanned once for all epochs.
    """
    tensors, run, run_id, _ = _checkpoint(spark, root, run_id, None)
    every = int(every or run["eval_every"])
    models = logistic_models(tensors.filter(F.col("run_id") == F.lit(run_id))).filter(
        F.col("epoch") % F.lit(every) == 0)
    if models.count() <= MAX_BROADCAST_MODELS:
        models = F.broadcast(models)
    valid = _valid(spark, root).withColumn("y", (F.col("label") == F.lit(run["target"])).cast("int"))
    rows = _with_run_split(valid, run).withColumn("run_id", F.lit(run_id))
    j = rows.join(models, "run_id")
    z = (F.col("features")[0].cast("double") * F.col("w0") + F.col("features")[1].cast("double") * F.col("w1")
         + F.col("features")[2].cast("double") * F.col("w2") + F.col("features")[3].cast("double") * F.col("w3")
         + F.col("b"))
    j = j.withColumn("z", z).withColumn("p", sigmoid(F.col("z")))
    j = j.withColumn("ok", threshold_prediction(F.col("p")) == F.col("y")).withColumn(
        "loss", bce_from_logit(F.col("z"), F.col("y")))
    return j.groupBy("epoch", "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.count_if("ok") * F.lit(100.0), F.count(F.lit(1))).alias("accuracy"),
        F.avg("loss").alias("loss"))


def parameter_trace(spark: SparkSession, root: str) -> DataFrame:
    """Bias and each named feature weight of every logistic run, by saved epoch."""
    tensors = read_table(spark, root, "checkpoint_tensors")
    runs = read_table(spark, root, "training_runs").filter(F.col("model") == "logistic").select("run_id")
    names = F.array(*[F.lit(m) for m in fl.MEASURES])
    t = tensors.filter((F.col("layer") == 0) & ((F.col("kind") == "b") | F.col("i").between(0, 3)))
    t = t.join(runs, "run_id", "left_semi")
    return t.select("run_id", "epoch",
                    F.when(F.col("kind") == "b", F.lit("bias")).otherwise(F.element_at(names, F.col("i") + 1)).alias("name"),
                    F.col("value")[0].cast("double").alias("value"))
