"""Run events as a stream: live run status, epoch losses, errors and an upserted loss table.

Events carry ``seq``, their order within a run; every result is ordered by
seq, never by arrival, so late and repeated events are harmless. Each job
keeps its progress in a checkpoint folder and can be stopped and restarted
without losing or double-counting events.
"""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeline.session import qualified
from gradeline.streaming import keyed_state

STATUS_OF_KIND = {"started": "training", "paused": "paused", "checkpoint_loaded": "paused",
                  "stopped": "idle", "finished": "idle", "error": "idle"}
EPOCH_KINDS = ["batch_progress", "epoch_done", "checkpoint_loaded"]


def event_stream(spark: SparkSession, root: str, table: str = "run_events", max_files: int | None = None) -> DataFrame:
    """A file stream over ``{root}/{table}.parquet``, a file or a folder of part files, and any later ones of that name pattern."""
    found = f"{root.rstrip('/')}/{table}*.parquet"
    reader = spark.readStream.schema(spark.read.parquet(found).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(found)


def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def status_aggregate(events: DataFrame) -> DataFrame:
    """Per-run fold of events into status fields (works on batch and streaming frames)."""
    kind, seq = F.col("kind"), F.col("seq")
    status = F.create_map(*[x for k, v in STATUS_OF_KIND.items() for x in (F.lit(k), F.lit(v))])[kind]
    is_bp = kind == "batch_progress"
    is_ed = kind == "epoch_done"
    return events.groupBy("run_id").agg(
        F.max_by(status, F.when(kind.isin(list(STATUS_OF_KIND)), seq)).alias("_status"),
        F.max_by(F.col("epoch"), F.when(kind.isin(EPOCH_KINDS), seq)).alias("_epoch"),
        F.max_by(F.col("loss"), F.when(is_ed, seq)).alias("loss"),
        F.max_by(F.col("current_batch"), F.when(is_bp, seq)).alias("_cur"),
        F.max_by(F.col("total_batches"), F.when(is_bp, seq)).alias("_tot"),
        F.max(F.when(is_bp, seq)).alias("_bp_seq"),
        F.max(F.when(is_ed, seq)).alias("_ed_seq"),
        F.collect_set(F.when(kind == "checkpoint_saved", seq)).alias("_ck"))


def status_columns(agg: DataFrame) -> DataFrame:
    """Final status columns from :func:`status_aggregate`."""
    total = F.coalesce(F.col("_tot"), F.lit(0)).cast("bigint")
    after = F.col("_ed_seq").isNotNull() & (F.col("_bp_seq").isNull() | (F.col("_ed_seq") > F.col("_bp_seq")))
    cur = F.when(after, total).otherwise(F.coalesce(F.col("_cur"), F.lit(0))).cast("bigint")
    progress = F.when(total == 0, F.lit(0.0)).otherwise(F.lit(100.0) * cur / total)
    return agg.select("run_id", F.coalesce("_status", F.lit("idle")).alias("status"),
                      F.coalesce("_epoch", F.lit(0)).cast("int").alias("epoch"), "loss",
                      cur.alias("current_batch"), total.alias("total_batches"),
                      F.size("_ck").cast("bigint").alias("checkpoints"), progress.alias("progress"))


def _filesystem(path: str):
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def latest_version(table: str) -> int | None:
    """Highest committed ``version=N`` folder of a versioned table, or None when there is none.

    A write that was broken off leaves a folder without Spark's success
    marker; it is passed over and replaced when the batch runs again.
    """
    fs, base = _filesystem(table)
    try:
        infos = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    except FileNotFoundError:
        return None
    versions = [int(i.base_name.split("=", 1)[1]) for i in infos
                if i.type == pafs.FileType.Directory and i.base_name.startswith("version=")
                and fs.get_file_info(f"{i.path}/_SUCCESS").type == pafs.FileType.File]
    return max(versions) if versions else None


def read_versioned(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest version of a versioned table."""
    table = qualified(spark, table)
    v = latest_version(table)
    if v is None:
        return None
    return spark.read.parquet(f"{table.rstrip('/')}/version={v}")


def upsert(batch: DataFrame, table: str, keys: list[str], order: str, version: int) -> None:
    """Merge rows into a versioned table, keeping per key the row with the highest ``order``.

    The merged table is written as ``version=N``; writing the same batch
    again rewrites the same version with the same rows, so the merge is
    idempotent and the order of batches does not matter.
    """
    spark = batch.sparkSession
    old = read_versioned(spark, table)
    rows = batch if old is None else old.unionByName(batch)
    cols = [c for c in rows.columns if c not in keys]
    merged = rows.groupBy(*keys).agg(*[F.max_by(F.col(c), F.col(order)).alias(c) for c in cols if c != order],
                                     F.max(order).alias(order))
    merged.select(*batch.columns).write.mode("overwrite").parquet(f"{table.rstrip('/')}/version={version}")


def epoch_loss_rows(events: DataFrame) -> DataFrame:
    """Per (run_id, epoch) of a batch of events: loss and seq of its highest-seq epoch_done."""
    done = events.filter(F.col("kind") == "epoch_done")
    return done.groupBy("run_id", "epoch").agg(F.max_by("loss", "seq").alias("loss"), F.max("seq").alias("seq"))


def merge_epoch_losses(events: DataFrame, table: str, version: int) -> None:
    """Upsert one batch of events' epoch losses into the loss table keyed by (run_id, epoch)."""
    upsert(epoch_loss_rows(events), table, ["run_id", "epoch"], "seq", version)


def stream_merge_epoch_losses(spark: SparkSession, root: str, table: str, checkpoint: str,
                              max_files: int | None = None) -> DataFrame:
    """Merge every micro-batch of the event stream into the loss table; return the table."""
    table = qualified(spark, table)

    def each(batch, batch_id):
        start = latest_version(table)
        merge_epoch_losses(batch, table, batch_id if start is None or batch_id > start else start + 1)

    _run(event_stream(spark, root, max_files=max_files).writeStream.foreachBatch(each), checkpoint)
    return read_versioned(spark, table)


def run_status_stream(spark: SparkSession, root: str, table: str, checkpoint: str,
                      max_files: int | None = None) -> DataFrame:
    """Fold the event stream into live per-run status, upserted into ``table``; return it.

    The streaming aggregate keeps one state row per run in the checkpoint;
    each micro-batch emits only the runs it changed, which replace their rows.
    """
    agg = status_aggregate(event_stream(spark, root, max_files=max_files))
    table = qualified(spark, table)

    def each(batch, batch_id):
        rows = status_columns(batch).withColumn("_batch", F.lit(batch_id).cast("bigint"))
        start = latest_version(table)
        upsert(rows, table, ["run_id"], "_batch", batch_id if start is None or batch_id > start else start + 1)

    _run(agg.writeStream.outputMode("update").foreachBatch(each), checkpoint)
    out = read_versioned(spark, table)
    return out.drop("_batch") if out is not None else None


def first_line(message: F.Column) -> F.Column:
    """Text up to the first line break (the whole text without one; null stays null)."""
    return F.regexp_extract(message, r"^([^\r\n]*)", 1)


def error_stream(events: DataFrame) -> DataFrame:
    """Distinct (run_id, seq) error events with ts, epoch, message and its first line."""
    err = events.filter(F.col("kind") == "error").dropDuplicates(["run_id", "seq"])
    return err.select("run_id", "seq", "ts", "epoch", "message",
                      F.when(F.col("message").isNotNull(), first_line(F.col("message"))).alias("first_line"))


def stream_to_parquet(df: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Append a streaming frame to a Parquet sink (exactly once) and read the sink back."""
    _run(df.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return df.sparkSession.read.parquet(sink)


def stream_epoch_losses(spark: SparkSession, root: str, sink: str, checkpoint: str,
                        max_files: int | None = None) -> DataFrame:
    """Each run's epoch losses as they arrive, once each, in a Parquet sink.

    Late events are emitted too, so nothing is ever forgotten; the state stays
    small because it holds ranges of sequence numbers.
    """
    losses = keyed_state.first_arrivals(event_stream(spark, root, max_files=max_files), F.col("kind") == "epoch_done",
                                        ["epoch", "loss", "ts"])
    with keyed_state.own_state(spark):
        return stream_to_parquet(losses, sink, checkpoint)


def stream_silent_runs(spark: SparkSession, root: str, sink: str, checkpoint: str, seconds: int = 60,
                       max_files: int | None = None) -> DataFrame:
    """Each time that a run fell silent for more than ``seconds`` without having ended.

    The sink holds what each batch changed. A late event that fills a gap takes the silence back.
    """
    changes = keyed_state.silence_changes(event_stream(spark, root, max_files=max_files), seconds)
    with keyed_state.own_state(spark):
        found = stream_to_parquet(changes, sink, checkpoint)
    return keyed_state.silent_runs(found, seconds, ["finished", "stopped", "error"])


def stream_run_errors(spark: SparkSession, root: str, sink: str, checkpoint: str,
                      max_files: int | None = None) -> DataFrame:
    """Error events as they arrive, once each, with their first message line, in a Parquet sink."""
    return stream_to_parquet(error_stream(event_stream(spark, root, max_files=max_files)), sink, checkpoint)
