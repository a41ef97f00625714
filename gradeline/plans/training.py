"""Training jobs: flower logistic units, image networks, run grids and resumed runs.

Each job trains every selected run together (one Spark job per epoch, see
:mod:`gradeline.operators.training`), writes checkpoints, a metrics table
and a run-event log below one output folder, and returns a metrics table.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.operators import sampling as sm
from gradeline.operators import synchronous as sync
from gradeline.operators import training as tr
from gradeline.operators import units
from gradeline.operators.images import rgb_rows
from gradeline.plans.flowers import _valid
from gradeline.plans.images import IMAGE_ROOT, kept_images, labelled_examples
from gradeline.session import scratch_path
from gradeline.sources import checkpoints as store
from gradeline.sources.tables import read_table

METRICS_SCHEMA = "run_id string, epoch int, split string, n bigint, loss double, accuracy double"
# Epochs that one call trains an image run; a longer run is resumed later.
MOST_EPOCHS = 500


def flower_splits(spark: SparkSession, root: str, seeds: set[str]) -> DataFrame:
    """Valid flower rows split 80/20 by each seed; ``finite`` is false for rows with a NaN measure.

    The split depends only on the seed, so it is ranked once per distinct
    seed (runs of a grid share few seeds) and checkpointed.
    """
    by_seed = _valid(spark, root).withColumn("_seed", F.explode(F.array(*[F.lit(x) for x in sorted(seeds)])))
    split = sm.train_val_split(by_seed, F.col("_seed"), 0.8, by=["_seed"])
    finite = F.forall("features", lambda x: ~F.isnan(x))
    return split.select("_seed", "sample_id", "split", "features", "label", finite.alias("finite")).checkpoint(eager=True)


def flower_examples(spark: SparkSession, root: str, specs: dict, targets: dict, splits: DataFrame | None = None) -> DataFrame:
    """Each run's rows of ``splits`` (see :func:`flower_splits`), y = (label == target).

    Rows with a NaN measure are set aside after the split: a NaN cannot be
    trained on or scored, and would make every loss NaN.
    """
    splits = flower_splits(spark, root, {str(s.seed) for s in specs.values()}) if splits is None else splits
    cfg = spark.createDataFrame([(r, str(s.seed), int(targets[r])) for r, s in specs.items()],
                                "run_id string, _seed string, _target int")
    ex = splits.filter("finite").join(F.broadcast(cfg), "_seed", "inner")
    return ex.select("run_id", F.col("sample_id").alias("row_id"), "split", "features",
                     (F.col("label") == F.col("_target")).cast("int").alias("y"))


def flower_rows(spark: SparkSession, root: str) -> DataFrame:
    """Valid flower rows (row_id, features, label), from which every logistic run takes its own split and target."""
    return _valid(spark, root).select(F.col("sample_id").alias("row_id"), "features", "label")


def fit_flowers(spark: SparkSession, root: str, specs: dict, targets: dict, work: str, init: dict | None = None, start_epoch: int = 0,
                save: dict | None = None, log_batches: bool = False) -> tr.FitResult:
    """Train logistic runs on the flowers, beside each other on shared copies of the rows.

    Runs of several shards are spread over tasks when their training rows are too many for one.
    """
    rows = flower_rows(spark, root)
    many = 0.8 * rows.count() * max(s.widths[0] for s in specs.values()) > tr.MAX_PACKED_VALUES
    spread = {r: s for r, s in specs.items() if many and s.shards > 1}
    if spread:
        tr.fit(spark, flower_examples(spark, root, spread, targets), spread, init, work, start_epoch, save, log_batches=log_batches)
    if len(spread) < len(specs):
        units.fit(rows, {r: s for r, s in specs.items() if r not in spread}, targets, init, work, start_epoch, save, log_batches)
    return tr.FitResult(spark, work, dict(specs))


def image_examples(spark: SparkSession, root: str, image_root: str = IMAGE_ROOT) -> DataFrame:
    """Labelled images that all runs share: the train folder trains, the test folder evaluates."""
    return _as_examples(labelled_examples(spark, root, image_root), "pixels")


def image_byte_examples(spark: SparkSession, root: str, image_root: str = IMAGE_ROOT) -> DataFrame:
    """:func:`image_examples` with features in bytes, which training reads as shares of 255."""
    return _as_examples(rgb_rows(kept_images(spark, root, image_root), ["origin", "split", "label"]), "rgb")


def _as_examples(images: DataFrame, features: str) -> DataFrame:
    return images.select(F.xxhash64("origin").alias("row_id"), F.when(F.col("split") == "train", "train").otherwise("val").alias("split"),
                         F.col(features).alias("features"), F.col("label").alias("y"))


def _save_rule(row):
    if not row["save_checkpoints"]:
        return None
    if row["model"] == "logistic":
        return lambda e: e >= 1
    return lambda e: e == 1 or e % 5 == 0


def _write_outputs(spark: SparkSession, out: str, result: tr.FitResult, runs: list[dict]) -> DataFrame:
    """Checkpoints (tensors then metadata), metrics, confusion counts and run events, all written by tasks."""
    kept = result.states.filter("kept").select("run_id", "epoch").distinct()
    info = spark.createDataFrame([(r["run_id"], r["seed"], float(r["lr"]), r["model"], r["target"]) for r in runs],
                                 "run_id string, seed decimal(20,0), lr double, model string, target int")
    if not kept.isEmpty():
        meta = kept.join(F.broadcast(info), "run_id").withColumn("saved_epoch", F.col("epoch"))
        store.write_checkpoints(result.checkpoints, meta, f"{out}/checkpoints", replace=False)
    (result.metrics.repartition("run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(f"{out}/metrics"))
    result.confusion.write.mode("overwrite").parquet(f"{out}/confusion")
    result.events.write.mode("overwrite").parquet(f"{out}/run_events")
    return spark.read.schema(METRICS_SCHEMA).parquet(f"{out}/metrics")


def train_runs(spark: SparkSession, root: str, runs: list, out: str, most_epochs: int | None = None,
               save_all: bool = False, log_batches: bool = False):
    """Train the given ``training_runs`` rows, all of one model kind, from their seeded initial weights."""
    specs = {r["run_id"]: tr.spec_from_row(r) for r in runs}
    save = {r["run_id"]: (lambda e: True) if save_all else _save_rule(r) for r in runs}
    if runs[0]["model"] == "logistic":
        return fit_flowers(spark, root, specs, {r["run_id"]: r["target"] for r in runs}, f"{out}/work", save=save, log_batches=log_batches)
    return tr.fit(spark, image_byte_examples(spark, root), specs, None, f"{out}/work", save=save, log_batches=log_batches,
                  most_epochs=most_epochs)


def train_flower_classifier(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train every logistic run; return loss and accuracy per run, epoch and split.

    Loss is the mean per-row binary cross-entropy of the model after the
    epoch; accuracy is in percent with prediction 1 at p >= 0.5. Checkpoints
    of every epoch of the runs whose settings ask for them,
    confusion counts and events are written beside the metrics, and
    ``set_aside`` counts the rows that each run left out for a NaN measure.
    """
    out = out or scratch_path(spark, "flower-training")
    runs = read_table(spark, root, "training_runs").filter(F.col("model") == "logistic").collect()
    result = train_runs(spark, root, runs, out)
    _rows_set_aside(flower_rows(spark, root), result).write.mode("overwrite").parquet(f"{out}/set_aside")
    metrics = _write_outputs(spark, out, result, runs)
    return metrics.select("run_id", "epoch", "split", "loss", "accuracy")


def _rows_set_aside(rows: DataFrame, result: tr.FitResult) -> DataFrame:
    """Per run and split, how many rows have a NaN measure: those that the split gave it less those it used."""
    n, missing = rows.agg(F.count("*"), F.count_if(F.exists("features", F.isnan))).first()
    trained = result.states.groupBy("run_id", "shard", "epoch").agg(F.max("n_train").alias("n")).groupBy("run_id", "epoch").agg(F.sum("n").alias("n"))
    left = F.lit(sm.split_point(n, 0.8)) - F.max("n")
    parts = F.inline(F.array(F.struct(F.lit("train").alias("split"), F.col("left").alias("n")),
                             F.struct(F.lit("val").alias("split"), (F.lit(missing) - F.col("left")).alias("n"))))
    return trained.groupBy("run_id").agg(left.alias("left")).select("run_id", parts)


def train_synchronous(spark: SparkSession, root: str) -> DataFrame:
    """Parameters and losses after every epoch of each synchronous logistic run, one step per global batch."""
    runs = read_table(spark, root, "training_runs").filter("model = 'logistic' and mode = 'sync'").collect()
    if not runs:
        return spark.createDataFrame([], sync.SCHEMA)
    specs = {r["run_id"]: tr.spec_from_row(r) for r in runs}
    return sync.train_synchronous(flower_rows(spark, root), specs, {r["run_id"]: r["target"] for r in runs})


def train_image_classifier(spark: SparkSession, root: str, out: str | None = None,
                           most_epochs: int | None = MOST_EPOCHS) -> DataFrame:
    """Train every mlp run on the image examples; return n, loss and accuracy per evaluated epoch and split.

    A run planned for more than ``most_epochs`` stops there with a checkpoint
    and a ``stopped`` event; :func:`resume_training` continues it. None trains
    every run to its plan.
    Confusion counts per evaluated epoch are written beside the metrics.
    """
    out = out or scratch_path(spark, "image-training")
    runs = read_table(spark, root, "training_runs").filter(F.col("model") == "mlp").collect()
    result = train_runs(spark, root, runs, out, most_epochs)
    metrics = _write_outputs(spark, out, result, runs)
    return metrics.select("run_id", "epoch", F.when(F.col("split") == "val", "test").otherwise("train").alias("split"),
                          "n", "loss", "accuracy")


def _default_run(spark, root, model):
    row = read_table(spark, root, "training_runs").filter(F.col("model") == model).orderBy("run_id").first()
    if row is None:
        raise ValueError(f"no {model} run")
    return row


def fit_logistic(spark: SparkSession, root: str, run_id: str | None = None, out: str | None = None) -> DataFrame:
    """Train one logistic run; per epoch: weights, epoch loss from the batch log, metrics on both splits."""
    out = out or scratch_path(spark, "fit-logistic")
    run = _default_run(spark, root, "logistic") if run_id is None else \
        read_table(spark, root, "training_runs").filter(F.col("run_id") == run_id).first()
    result = train_runs(spark, root, [run], out, save_all=True, log_batches=True)
    return _fit_table(spark, out, result, run)


def fit_mlp(spark: SparkSession, root: str, run_id: str | None = None, out: str | None = None,
            most_epochs: int | None = MOST_EPOCHS) -> DataFrame:
    """Train one multilayer run on images, evaluated every second epoch (the run's interval)."""
    out = out or scratch_path(spark, "fit-mlp")
    runs = read_table(spark, root, "training_runs").filter(F.col("model") == "mlp")
    run = runs.orderBy(F.col("epochs"), F.col("run_id")).first() if run_id is None else \
        runs.filter(F.col("run_id") == run_id).first()
    result = train_runs(spark, root, [run], out, most_epochs, save_all=True, log_batches=True)
    return _fit_table(spark, out, result, run)


def _fit_table(spark, out, result, run) -> DataFrame:
    """One row per epoch: epoch loss (mean batch loss), train/val loss and accuracy when evaluated, weights."""
    m = _write_outputs(spark, out, result, [run])
    batches = tr.batch_log(spark, result).groupBy("run_id", "epoch").agg(
        F.avg("loss").alias("epoch_loss"), F.count(F.lit(1)).alias("batches"))
    piv = m.groupBy("run_id", "epoch").agg(
        *[F.max(F.when(F.col("split") == s, F.col(c))).alias(f"{s}_{c}") for s in ("train", "val")
          for c in ("loss", "accuracy")])
    weights = result.models.filter("kept").select("run_id", "epoch", F.col("value").alias("weights"))
    return batches.join(piv, ["run_id", "epoch"], "full").join(weights, ["run_id", "epoch"], "left")


def fit_run_grid(spark: SparkSession, root: str, epochs: int = 12, out: str | None = None) -> DataFrame:
    """Train the grid of every target x learning rate x seed found among logistic runs at once.

    Grid runs use batch 16, Adam and the sequential (sync) algorithm; all of
    them share each epoch's Spark job. Returns per-epoch metrics of every run.
    """
    out = out or scratch_path(spark, "run-grid")
    runs = read_table(spark, root, "training_runs").filter(F.col("model") == "logistic")
    grid = (runs.select("target").distinct().join(runs.select("lr").distinct(), how="cross")
            .join(runs.select("seed").distinct(), how="cross"))
    rows = []
    for g in sorted(grid.collect(), key=lambda x: (x["target"], x["lr"], int(x["seed"]))):
        rows.append({"run_id": f"grid-t{g['target']}-lr{Fraction(g['lr']).limit_denominator(10**9)}-s{int(g['seed'])}",
                     "model": "logistic", "target": g["target"], "seed": g["seed"], "lr": g["lr"], "batch_size": 16,
                     "epochs": epochs, "hidden": [], "optimizer": "adam", "output_relu": None, "mode": "sync",
                     "shards": 1, "eval_every": 1, "save_checkpoints": False})
    specs = {r["run_id"]: tr.spec_from_row(r) for r in rows}
    targets = {r["run_id"]: r["target"] for r in rows}
    result = fit_flowers(spark, root, specs, targets, f"{out}/work")
    metrics = _write_outputs(spark, out, result, rows)
    info = spark.createDataFrame([(r["run_id"], r["target"], float(r["lr"]), r["seed"]) for r in rows],
                                 "run_id string, target int, lr double, seed decimal(20,0)")
    return metrics.join(F.broadcast(info), "run_id").select("run_id", "target", "lr", "seed", "epoch", "split", "n",
                                                          "loss", "accuracy")


def resume_training(spark: SparkSession, root: str, run_id: str | None = None, epoch: int | None = None,
                    target_epochs: int | None = None, lr: float | None = None,
                    out: str | None = None, saved: str | None = None,
                    most_epochs: int | None = MOST_EPOCHS) -> DataFrame:
    """Continue a run from a saved checkpoint's weights and Adam state up to ``target_epochs``.

    Without a run, the smallest run_id whose latest restorable epoch is short
    of its plan is resumed to the plan. A learning rate different from the
    run's forks a new run id (``<run>-lr<lr>``) whose parent is the old run.
    Mini-batch order depends on (seed, epoch), so a resumed run takes the
    same steps an unbroken one would.

    ``saved`` names the output folder of an earlier training job; its
    checkpoints are then read instead of the checkpoint tables. An image run
    more than ``most_epochs`` short of its target stops again on the way.
    """
    from gradeline.operators import checkpoints as ck
    from gradeline.plans.checkpoints import restore_checkpoint

    out = out or scratch_path(spark, "resume")
    runs = read_table(spark, root, "training_runs")
    if saved:
        latest = store.read_meta(spark, f"{saved}/checkpoints").groupBy("run_id").agg(F.max("epoch").alias("epoch"))
    else:
        latest = ck.latest_checkpoint_per_run(read_table(spark, root, "checkpoint_meta"),
                                              read_table(spark, root, "checkpoint_tensors"))
    if run_id is None:
        cand = latest.join(runs.select("run_id", "epochs"), "run_id").filter(F.col("epoch") < F.col("epochs"))
        pick = cand.orderBy("run_id").first() or latest.orderBy("run_id").first()
        if pick is None:
            raise FileNotFoundError("no restorable checkpoint")
        run_id, epoch = pick["run_id"], int(pick["epoch"])
    elif epoch is None:
        row = latest.filter(F.col("run_id") == run_id).first()
        if row is None:
            raise FileNotFoundError(f"no restorable checkpoint of {run_id}")
        epoch = int(row["epoch"])
    run = runs.filter(F.col("run_id") == run_id).first().asDict()
    params = (ck.expand_params(store.read_checkpoint(spark, f"{saved}/checkpoints", run_id, epoch)) if saved
              else restore_checkpoint(spark, root, run_id, epoch))
    spec = tr.spec_from_row(run)
    target = target_epochs or (run["epochs"] if run["epochs"] > epoch else epoch + 2)
    new_id = run_id
    if lr is not None and float(lr) != float(run["lr"]):
        new_id = f"{run_id}-lr{lr}"
        spec.lr = float(lr)
    spec.run_id, spec.epochs = new_id, target
    rows = [r.asDict() for r in params.collect()]
    state = tr.params_from_rows(rows, spec.widths)
    specs = {new_id: spec}
    run.update(run_id=new_id, lr=spec.lr, epochs=target, parent_run_id=run_id)
    save = {new_id: _save_rule(run)}
    if spec.model == "logistic":
        result = fit_flowers(spark, root, specs, {new_id: run["target"]}, f"{out}/work", {new_id: state}, epoch, save)
    else:
        result = tr.fit(spark, image_byte_examples(spark, root), specs, {new_id: state}, f"{out}/work", start_epoch=epoch,
                        save=save, most_epochs=most_epochs)
    metrics = _write_outputs(spark, out, result, [run])
    return metrics.select("run_id", F.lit(run_id).alias("parent_run_id"), F.lit(epoch).alias("resumed_from"),
                          "epoch", "split", "n", "loss", "accuracy")


def trial_specs(trials: list, epochs: int, seed: int = 42) -> dict:
    """Run specs of search trials: len(layers) hidden layers of width channel_size."""
    specs = {}
    for t in trials:
        depth = len(t["layers"] or ["conv2d"])
        opt = t["optimizer"] or "adam"
        specs[f"trial-{t['trial_id']}"] = tr.RunSpec(
            f"trial-{t['trial_id']}", "mlp", seed, float(t["learning_rate"] or 0.001), int(t["batch_size"] or 64),
            epochs, [3072, *([int(t["channel_size"] or 64)] * depth), 10], opt, True, 1, epochs, 10)
    return specs


def evaluate_trial_settings(spark: SparkSession, root: str, trials: DataFrame, epochs: int = 3,
                            seed: int = 42, out: str | None = None) -> DataFrame:
    """Train one network per trial (all in one job) and score it on the test images.

    The default evaluator is a ReLU network of ``len(layers)`` hidden layers
    of width ``channel_size`` trained with the trial's rate, batch size and
    optimizer; layer type and kernel size do not reach it.
    """
    from gradeline.operators.search import with_defaults
    out = out or scratch_path(spark, "trials")
    rows = with_defaults(trials).collect()
    specs = trial_specs(rows, epochs, seed)
    result = tr.fit(spark, image_byte_examples(spark, root), specs, None, f"{out}/work",
                    save={r: False for r in specs}, log_batches=False)
    scores = result.metrics.filter((F.col("epoch") == epochs) & (F.col("split") == "val")).select(
        F.regexp_extract("run_id", r"^trial-(\d+)$", 1).cast("bigint").alias("trial_id"), "n", "loss", "accuracy")
    return with_defaults(trials).drop("accuracy").join(scores, "trial_id", "left").fillna(0, ["n"])


def evaluate_trials(spark: SparkSession, root: str, epochs: int = 3) -> DataFrame:
    """Validation accuracy of an image classifier trained with every logged trial's settings."""
    trials = read_table(spark, root, "search_trials").select(
        "trial_id", "round", "layers", "kernel_size", "channel_size", "learning_rate", "batch_size", "optimizer")
    return evaluate_trial_settings(spark, root, trials, epochs).select(
        "trial_id", "round", "layers", "kernel_size", "channel_size", "learning_rate", "batch_size", "optimizer",
        "n", "loss", "accuracy")


def score_trials_with(spark: SparkSession, root: str, evaluator, prepare=None) -> DataFrame:
    """Every logged trial scored on the images by the caller's own evaluator (see ``operators.search.score_trials``)."""
    from gradeline.operators import search as sr
    return sr.score_trials(read_table(spark, root, "search_trials"), image_examples(spark, root), evaluator, prepare)


def architecture_search(spark: SparkSession, root: str, rounds: int = 2, per_round: int = 8, epochs: int = 2,
                        top_k: int = 4, seed: int = 0) -> DataFrame:
    """Rounds of sample -> train and score -> reweight; returns every trial with the best ranked first.

    Each round draws ``per_round`` trials from the current weights, trains
    them together, and reweights the space by value frequency, and the
    learning rate by its spread, among the ``top_k`` best trials so far
    (cross-entropy method).
    """
    from gradeline.operators import search as sr
    space = read_table(spark, root, "search_space")
    scored = None
    for rnd in range(rounds):
        drawn = (sr.sample_trials(spark, space, per_round, seed).withColumn("round", F.lit(0)) if scored is None
                 else sr.suggest_trials(scored, space, per_round, top_k, seed + rnd))
        got = evaluate_trial_settings(spark, root, drawn, epochs).checkpoint(eager=True)
        scored = got if scored is None else scored.unionByName(got)
    from pyspark.sql import Window
    order = [F.desc_nulls_last("accuracy"), F.asc("trial_id")]
    return scored.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "round", "trial_id", "accuracy", "layers", "kernel_size", "channel_size", "learning_rate",
        "batch_size", "optimizer")
