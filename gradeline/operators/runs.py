"""Run logs: batch losses, epoch losses from events, run summaries and lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_KINDS = ["finished", "error", "stopped"]


def distinct_batches(batch_losses: DataFrame) -> DataFrame:
    """Batch-log rows once each (copies share run, epoch, split and batch id).

    Hash-partitioning by (run_id, epoch) once clusters the data for both the
    de-duplication and every per-epoch aggregate after it, so the plan has a
    single exchange.
    """
    keys = ["run_id", "epoch", "split", "batch_id"]
    return batch_losses.repartition("run_id", "epoch").dropDuplicates(keys)


def split_losses(batches: DataFrame) -> DataFrame:
    """Per (run_id, epoch, split): unweighted and weighted means, rows and batches."""
    return batches.groupBy("run_id", "epoch", "split").agg(
        F.avg("loss").alias("loss"),
        F.try_divide(F.sum(F.col("loss") * F.col("n")), F.sum("n")).alias("weighted_loss"),
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("batches"),
        F.sum("loss").alias("loss_sum"))


def epoch_loss(batch_losses: DataFrame) -> DataFrame:
    """Training loss per run and epoch: mean of batch losses, each batch weighted alike."""
    s = split_losses(distinct_batches(batch_losses).filter(F.col("split") == "train"))
    return s.select("run_id", "epoch", "loss", "batches")


def weighted_epoch_loss(batch_losses: DataFrame) -> DataFrame:
    """Training loss per run and epoch, with batches weighted alike and weighted by their rows."""
    s = split_losses(distinct_batches(batch_losses.filter(F.col("split") == "train")))
    return s.select("run_id", "epoch", "loss", "weighted_loss")


def evaluation_loss(batch_losses: DataFrame) -> DataFrame:
    """Validation loss per run and epoch as batch mean, row mean and batch sum per row."""
    s = split_losses(distinct_batches(batch_losses).filter(F.col("split") == "val"))
    return s.select("run_id", "epoch", F.col("loss").alias("batch_mean"), F.col("weighted_loss").alias("row_mean"),
                    (F.col("loss_sum") / F.col("rows")).alias("batch_sum_per_row"), F.col("rows").alias("n"))


def train_val_loss_gap(batch_losses: DataFrame) -> DataFrame:
    """Per run and epoch having both splits: train and validation loss and their gap."""
    s = split_losses(distinct_batches(batch_losses))
    g = s.groupBy("run_id", "epoch").agg(
        F.max(F.when(F.col("split") == "train", F.col("loss"))).alias("train_loss"),
        F.max(F.when(F.col("split") == "val", F.col("loss"))).alias("val_loss"),
        F.count_if(F.col("split") == "train").alias("_t"), F.count_if(F.col("split") == "val").alias("_v"))
    g = g.filter((F.col("_t") > 0) & (F.col("_v") > 0))
    return g.select("run_id", "epoch", "train_loss", "val_loss", (F.col("val_loss") - F.col("train_loss")).alias("gap"))


def run_metrics(batch_losses: DataFrame) -> DataFrame:
    """Long-form metrics per (run_id, epoch, split): loss, weighted_loss, rows, batches."""
    s = split_losses(distinct_batches(batch_losses))
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                        for m in ("loss", "weighted_loss", "rows", "batches")])
    return s.select("run_id", "epoch", "split", F.inline(metrics))


def batch_loss_quantiles(batch_losses: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact n and approximate p50, p90, p99 of each run's training batch losses.

    ``percentile_approx`` merges per-partition sketches, so a run holding a
    third of all rows is still summarised by partial aggregation.
    """
    b = distinct_batches(batch_losses).filter(F.col("split") == "train")
    q = F.percentile_approx("loss", [0.5, 0.9, 0.99], accuracy)
    g = b.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("run_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def latest_by_seq(kind: str, value: str) -> F.Column:
    """Value of the highest-seq event of a kind (null when there is none)."""
    return F.max_by(F.col(value), F.when(F.col("kind") == kind, F.col("seq")))


def epoch_losses(events: DataFrame) -> DataFrame:
    """Per (run_id, epoch): loss and seq of the highest-seq ``epoch_done`` event."""
    done = events.filter(F.col("kind") == "epoch_done")
    return done.groupBy("run_id", "epoch").agg(F.max_by("loss", "seq").alias("loss"), F.max("seq").alias("seq"))


def run_summary(runs: DataFrame, events: DataFrame) -> DataFrame:
    """One row per run: config, last and best epoch loss, checkpoints and end state.

    A single aggregate over the events grouped by run; every field is a
    ``max_by``/``min_by`` with the kinds that set it, so repeated events
    change nothing and a hot run is combined map-side.
    """
    is_done = F.col("kind") == "epoch_done"
    finite = is_done & F.col("loss").isNotNull() & ~F.isnan("loss")
    ev = events.select("run_id", "seq", "kind", "epoch", "loss")
    g = ev.groupBy("run_id").agg(
        F.max_by(F.col("epoch"), F.when(is_done, F.col("seq"))).alias("last_epoch"),
        F.max_by(F.col("loss"), F.when(is_done, F.col("seq"))).alias("last_loss"),
        F.min(F.when(finite, F.col("loss"))).alias("best_loss"),
        F.min_by(F.col("epoch"), F.when(finite, F.struct("loss", F.col("epoch").isNull(), "epoch"))).alias("best_epoch"),
        F.count_distinct(F.when(F.col("kind") == "checkpoint_saved", F.col("seq"))).alias("checkpoints"),
        F.max_by(F.col("kind"), F.when(F.col("kind").isin(END_KINDS), F.col("seq"))).alias("ended"))
    out = runs.select("run_id", "model", "lr", "epochs").join(g, "run_id", "left")
    return out.select("run_id", "model", "lr", "epochs", "last_epoch", "last_loss", "best_loss", "best_epoch",
                      F.coalesce("checkpoints", F.lit(0)).alias("checkpoints"), "ended")


def convergence_epoch(events: DataFrame, threshold: float = 0.1) -> DataFrame:
    """First epoch whose reported loss is below ``threshold`` (NaN never is), and epochs reported."""
    e = epoch_losses(events)
    return e.groupBy("run_id").agg(
        F.min(F.when(F.col("loss") < F.lit(threshold), F.col("epoch"))).alias("first_epoch"),
        F.count_distinct("epoch").alias("epochs"))


def final_losses(events: DataFrame) -> DataFrame:
    """Loss of each run's highest-seq ``epoch_done`` event."""
    done = events.filter(F.col("kind") == "epoch_done")
    return done.groupBy("run_id").agg(F.max_by("loss", "seq").alias("final_loss"))


def lr_comparison(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Runs, mean and min final loss per (model, target, lr); NaN or missing losses not averaged."""
    j = runs.select("run_id", "model", "target", "lr").join(final_losses(events), "run_id", "left")
    ok = F.when(F.col("final_loss").isNotNull() & ~F.isnan("final_loss"), F.col("final_loss"))
    return j.groupBy("model", "target", "lr").agg(
        F.count(F.lit(1)).alias("runs"), F.avg(ok).alias("mean_final_loss"), F.min(ok).alias("min_final_loss"))


def stale_runs(events: DataFrame) -> DataFrame:
    """Runs without an end event, their last event time, seq and count, and idle hours at stream end."""
    end_ts = events.agg(F.max("ts").alias("t")).first()["t"]
    g = events.groupBy("run_id").agg(
        F.max("ts").alias("last_ts"), F.max("seq").alias("last_seq"),
        F.count_distinct("seq").alias("events"), F.count_if(F.col("kind").isin(END_KINDS)).alias("_ends"))
    g = g.filter(F.col("_ends") == 0)
    idle = (F.unix_micros(F.lit(end_ts).cast("timestamp")) - F.unix_micros(F.col("last_ts"))) / F.lit(3.6e9)
    return g.select("run_id", "last_ts", "last_seq", "events", idle.alias("idle_hours"))


def run_lineage(runs: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Root run and depth of each run along its fork links, by pointer doubling.

    Each round joins every run's current ancestor to that ancestor's own
    ancestor, doubling the distance covered, so a chain of length d needs
    about log2(d) equi-joins. A run whose ancestor still has a parent after
    enough rounds to cover every chain sits on (or behind) a cycle and gets
    null root and depth.
    """
    spark = runs.sparkSession
    base = runs.select("run_id", "parent_run_id")
    known = base.select(F.col("run_id").alias("_p"))
    # A parent that is not in the table ends the chain like no parent.
    edges = base.join(known, base["parent_run_id"] == known["_p"], "left").select(
        "run_id", F.col("_p").alias("anc"))
    state = edges.select("run_id", "anc", F.when(F.col("anc").isNull(), 0).otherwise(1).alias("dist"))
    n = base.count()
    rounds = 0
    while (1 << rounds) <= max(n, 1) and rounds < max_rounds:
        step = state.select(F.col("run_id").alias("anc"), F.col("anc").alias("anc2"), F.col("dist").alias("d2"))
        state = state.join(step, "anc", "left").select(
            "run_id",
            F.when(F.col("anc2").isNotNull(), F.col("anc2")).otherwise(F.col("anc")).alias("anc_new"),
            (F.col("dist") + F.coalesce(F.col("d2"), F.lit(0))).alias("dist"),
            F.col("anc"))
        state = _cut_lineage(state.select("run_id", F.col("anc_new").alias("anc"), "dist"), spark)
        rounds += 1
    # after the rounds, anc is the furthest ancestor reached; a root has no parent
    has_parent = edges.select(F.col("run_id").alias("anc"), F.col("anc").alias("_pp"))
    final = state.join(has_parent, "anc", "left")
    root = F.when(F.col("anc").isNull(), F.col("run_id")).when(F.col("_pp").isNull(), F.col("anc"))
    depth = F.when(F.col("anc").isNull(), F.lit(0)).when(F.col("_pp").isNull(), F.col("dist"))
    return final.select("run_id", root.alias("root_run_id"), depth.cast("int").alias("depth"))


def _cut_lineage(df: DataFrame, spark) -> DataFrame:
    """Materialise an iteration's state in the shared checkpoint folder."""
    from gradeline.session import checkpoint_root
    checkpoint_root(spark)
    return df.checkpoint(eager=True)


def plan_restarts(runs: DataFrame, events: DataFrame, saved: DataFrame) -> DataFrame:
    """Per unfinished run: how it ended, the epoch it reached, and the last saved epoch not beyond that.

    ``saved`` holds (run_id, epoch) of restorable checkpoints. Events are
    ordered by ``seq``, so repeated and late rows change nothing.
    """
    moved = F.col("kind").isin("epoch_done", "checkpoint_loaded") & F.col("epoch").isNotNull()
    ended = F.col("kind").isin("error", "stopped")
    state = events.groupBy("run_id").agg(
        F.max_by(F.when(ended, F.col("kind")), F.when(ended, F.col("seq"))).alias("ended"),
        F.coalesce(F.max_by(F.when(moved, F.col("epoch")), F.when(moved, F.col("seq"))), F.lit(0)).alias("reached"),
        F.bool_or(F.col("kind") == "finished").alias("finished"))
    state = runs.select("run_id", "epochs").join(state.filter(~F.col("finished")), "run_id")
    usable = state.select("run_id", "reached").join(saved, "run_id").filter(F.col("epoch") <= F.col("reached"))
    last = usable.groupBy("run_id").agg(F.max("epoch").alias("last"))
    restart = F.coalesce(F.col("last"), F.lit(0))
    return state.join(last, "run_id", "left").select(
        "run_id", "ended", "reached", restart.alias("restart_epoch"), (F.col("reached") - restart).alias("epochs_lost"),
        F.greatest(F.col("epochs") - restart, F.lit(0)).alias("epochs_left"))
