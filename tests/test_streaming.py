"""Streams equal their batch results, also when events arrive in pieces, out of order,
repeated, and across a restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from gradeline.operators import runs as rn
from gradeline.plans import reference_sql, streams
from gradeline.streaming import events as st
from gradeline.streaming import keyed_state

from .conftest import assert_same, data_dir, duck, rows_of_spark


def _write(df, path):
    import pyarrow.parquet as pq
    pq.write_table(df.toArrow(), path,
                   coerce_timestamps="us", allow_truncated_timestamps=True)


def _pieces(spark, k=3):
    """Events split into k files in scrambled order, plus a file repeating some events."""
    src = spark.read.parquet(os.path.join(data_dir("sf0.01"), "run_events.parquet"))
    folder = tempfile.mkdtemp(prefix="events-")
    shuffled = src.withColumn("_h", F.xxhash64("run_id", "seq") % k)
    for i in range(k):
        part = shuffled.filter(F.abs(F.col("_h")) == i).drop("_h").orderBy(F.desc("seq"))
        _write(part, os.path.join(folder, f"run_events_{i}.parquet"))
    return src, folder


def _add_repeats(src, folder):
    _write(src.filter(F.col("kind").isin("epoch_done", "error", "checkpoint_saved")),
           os.path.join(folder, "run_events_repeat.parquet"))


def test_status_stream_restart_equals_batch(spark):
    src, folder = _pieces(spark)
    base = tempfile.mkdtemp(prefix="status-")
    st.run_status_stream(spark, folder, f"{base}/t", f"{base}/c", max_files=1)
    _add_repeats(src, folder)
    got = st.run_status_stream(spark, folder, f"{base}/t", f"{base}/c", max_files=1)
    want = st.status_columns(st.status_aggregate(src))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_epoch_loss_stream_no_duplicates_after_restart(spark):
    src, folder = _pieces(spark)
    base = tempfile.mkdtemp(prefix="losses-")
    st.stream_epoch_losses(spark, folder, f"{base}/s", f"{base}/c", max_files=1)
    _add_repeats(src, folder)
    got = st.stream_epoch_losses(spark, folder, f"{base}/s", f"{base}/c", max_files=1)
    want = src.filter(F.col("kind") == "epoch_done").select("run_id", "seq", "epoch", "loss", "ts").distinct()
    assert got.count() == want.count() == got.select("run_id", "seq").distinct().count()
    assert rows_of_spark(got) == rows_of_spark(want)


def test_silences_do_not_depend_on_arrival(spark):
    _, folder = _pieces(spark)
    base = tempfile.mkdtemp(prefix="silent-")
    st.stream_silent_runs(spark, folder, f"{base}/s", f"{base}/c", max_files=1)
    _add_repeats(spark.read.parquet(os.path.join(data_dir("sf0.01"), "run_events.parquet")), folder)
    got = st.stream_silent_runs(spark, folder, f"{base}/s", f"{base}/c", max_files=1)
    assert got.count() > 0
    assert_same(got, duck(data_dir("sf0.01")), reference_sql("stream_silent_runs"))


def test_a_late_event_takes_a_silence_back(spark):
    # made-up events: seconds, number and kind
    def write(name, rows):
        events = spark.createDataFrame(rows, "run_id string, s double, seq long, kind string")
        _write(events.select("run_id", "seq", F.timestamp_seconds("s").alias("ts"), "kind"), os.path.join(folder, f"run_events_{name}.parquet"))

    folder, base = tempfile.mkdtemp(prefix="events-"), tempfile.mkdtemp(prefix="silent-")
    found = lambda: sorted((r["run_id"], r["silent_since"].timestamp(), r["last_seq"], r["last_kind"]) for r in
                           st.stream_silent_runs(spark, folder, f"{base}/s", f"{base}/c").collect())
    write(0, [("a", 0.0, 1, "started"), ("a", 100.0, 3, "paused"), ("b", 0.0, 1, "started"), ("b", 60.0, 2, "finished"), ("c", 160.0, 1, "started")])
    assert found() == [("a", 0.0, 1, "started")]
    write(1, [("a", 50.0, 2, "epoch_done"), ("c", 160.000001, 2, "started"), ("b", 60.0, 2, "finished")])
    assert found() == [("a", 100.0, 3, "paused")]
    write(2, [("a", 100.0, 4, "epoch_done"), ("a", 300.0, 5, "stopped"), ("c", 300.0, 3, "started")])
    assert found() == [("a", 100.0, 4, "epoch_done"), ("c", 160.000001, 2, "started")]
    # Events before a stretch that join it one by one leave no silence.
    for k, second in enumerate((250.0, 200.0)):
        write(3 + k, [("c", second, 10 + k, "epoch_done")])
        found()
    assert found() == [("a", 100.0, 4, "epoch_done")]


def test_numbers_before_known_ranges_pass_once(spark):
    # made-up events that arrive from last to first
    folder, base = tempfile.mkdtemp(prefix="events-"), tempfile.mkdtemp(prefix="losses-")
    for k, seq in enumerate((30, 31, 20, 5, 4, 4, 19, 30)):
        row = spark.createDataFrame([("a", seq, "epoch_done", k, None if k % 2 else float("nan"))],
                                    "run_id string, seq long, kind string, epoch int, loss double")
        _write(row.withColumn("ts", F.timestamp_micros(F.lit(1_234_567))), os.path.join(folder, f"run_events_{k}.parquet"))
        got = st.stream_epoch_losses(spark, folder, f"{base}/s", f"{base}/c", max_files=1).orderBy("epoch").collect()
    assert [(r["seq"], r["epoch"], r["loss"] is None) for r in got] == [
        (30, 0, False), (31, 1, True), (20, 2, False), (5, 3, True), (4, 4, False), (19, 6, False)]
    assert all(r["ts"].microsecond == 234567 for r in got)


def test_numbers_without_gaps_are_one_range():
    rng = np.random.default_rng(1)
    firsts = lasts = np.zeros(0, dtype=np.int64)
    numbers = rng.permutation(500)
    for k, part in enumerate(np.split(numbers, 50)):
        firsts, lasts = keyed_state.add_to_ranges(firsts, lasts, np.sort(part))
        held = [x for a, b in zip(firsts, lasts, strict=True) for x in range(a, b + 1)]
        assert held == sorted(numbers[:10 * (k + 1)])
    assert (firsts.tolist(), lasts.tolist()) == ([0], [499])


def test_error_stream_restart(spark):
    src, folder = _pieces(spark)
    base = tempfile.mkdtemp(prefix="errors-")
    st.stream_run_errors(spark, folder, f"{base}/s", f"{base}/c", max_files=2)
    _add_repeats(src, folder)
    got = st.stream_run_errors(spark, folder, f"{base}/s", f"{base}/c", max_files=2)
    assert got.count() == src.filter(F.col("kind") == "error").select("run_id", "seq").distinct().count()
    for r in got.collect():
        assert r["first_line"] == (r["message"].splitlines()[0] if r["message"] else r["message"]) or \
            (r["message"] == "" and r["first_line"] == "")


def test_merge_is_idempotent_and_order_free(spark):
    src = spark.read.parquet(os.path.join(data_dir("odd"), "run_events.parquet"))
    want = rows_of_spark(rn.epoch_losses(src))
    table = os.path.join(tempfile.mkdtemp(prefix="merge-"), "t")
    parts = [src.filter(F.abs(F.xxhash64("seq") % 3) == i) for i in range(3)]
    version = 0
    for p in [parts[2], parts[0], parts[0], parts[1]]:
        st.merge_epoch_losses(p, table, version)
        version += 1
    got = st.read_versioned(spark, table)
    assert rows_of_spark(got) == want
    st.merge_epoch_losses(src, table, version)
    assert rows_of_spark(st.read_versioned(spark, table)) == want


def _as_folder(spark):
    """The small event table as a folder of part files."""
    src = spark.read.parquet(os.path.join(data_dir("sf0.01"), "run_events.parquet"))
    root = tempfile.mkdtemp(prefix="events-")
    src.repartition(3).write.parquet(os.path.join(root, "run_events.parquet"))
    return root


def test_losses_merge_from_a_folder_of_part_files(spark):
    assert_same(streams.merge_epoch_losses(spark, _as_folder(spark)), duck(data_dir("sf0.01")), reference_sql("merge_epoch_losses"))


def test_status_of_a_folder_of_part_files(spark):
    assert_same(streams.run_status_stream(spark, _as_folder(spark)), duck(data_dir("sf0.01")), reference_sql("run_status_stream"))


def test_epoch_losses_of_a_folder_of_part_files(spark):
    assert_same(streams.stream_epoch_losses(spark, _as_folder(spark)), duck(data_dir("sf0.01")), reference_sql("stream_epoch_losses"))


def test_errors_of_a_folder_of_part_files(spark):
    assert_same(streams.stream_run_errors(spark, _as_folder(spark)), duck(data_dir("sf0.01")), reference_sql("stream_run_errors"))


def test_silences_of_a_folder_of_part_files(spark):
    assert_same(streams.stream_silent_runs(spark, _as_folder(spark)), duck(data_dir("sf0.01")), reference_sql("stream_silent_runs"))


def test_first_line_rules(spark):
    df = spark.createDataFrame([("a\nb",), ("one",), (None,), ("x\r\ny",)], "m string")
    got = [r[0] for r in df.select(F.when(F.col("m").isNotNull(), st.first_line(F.col("m")))).collect()]
    assert got == ["a", "one", None, "x"]
