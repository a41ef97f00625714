"""Own state per key of a stream: the events seen so far, and stretches of activity.

Both states stay small however many events arrive. Sequence numbers are
remembered as ranges, so a block of events without gaps is one range. A
run's times are remembered as stretches: from the first to the last event of
a time in which it was never silent. Neither depends on the order of arrival.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Sequence numbers that share a state, so that a long run's events spread over tasks.
BLOCK = 1 << 16
JSON_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
STRETCH = ["start", "end", "seq", "kind"]


@contextmanager
def own_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, which own state needs."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(PROVIDER)
        else:
            spark.conf.set(PROVIDER, before)


def add_to_ranges(firsts: np.ndarray, lasts: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of whole numbers with numbers added that they didn't hold."""
    firsts, lasts = np.concatenate([firsts, new]), np.concatenate([lasts, new])
    order = np.argsort(firsts)
    firsts, lasts = firsts[order], lasts[order]
    opens = np.append(True, firsts[1:] > lasts[:-1] + 1)
    return firsts[opens], lasts[np.append(np.flatnonzero(opens)[1:] - 1, len(lasts) - 1)]


class FirstArrivals(StatefulProcessor):
    """Lets each ``seq`` of a key pass once, if it has an ``event``."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "firsts array<bigint>, lasts array<bigint>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        firsts, lasts = (np.array(x, dtype=np.int64) for x in (self.seen.get() if self.seen.exists() else ((), ())))
        changed = False
        for frame in rows:
            seqs, at = np.unique(frame["seq"].to_numpy(), return_index=True)
            place = np.searchsorted(firsts, seqs, side="right") - 1
            new = place < 0
            new[~new] = seqs[~new] > lasts[place[~new]]
            if new.any():
                changed = True
                firsts, lasts = add_to_ranges(firsts, lasts, seqs[new])
                fresh = frame.iloc[at[new]]
                yield fresh[fresh["event"].notna()][["run_id", "seq", "event"]]
        if changed:
            self.seen.update((firsts.tolist(), lasts.tolist()))


def first_arrivals(events: DataFrame, passing: Column, columns: list[str]) -> DataFrame:
    """``run_id``, ``seq`` and ``columns`` of the events that are ``passing``, each once, however late.

    All events of the stream are remembered, passing or not, because only then their numbers have no gaps.
    """
    event = F.when(passing, F.to_json(F.struct(*columns), JSON_TIMES)).alias("event")
    found = events.select("run_id", "seq", event, F.expr(f"seq div {BLOCK}").alias("block")).groupBy(
        "run_id", "block").transformWithStateInPandas(FirstArrivals(), "run_id string, seq bigint, event string", "Append", "None")
    return found.select("run_id", "seq", F.from_json("event", events.select(*columns).schema, JSON_TIMES).alias("event")).select(
        "run_id", "seq", "event.*")


def join_stretches(rows: pd.DataFrame, silence: int) -> pd.DataFrame:
    """Stretches of each run joined where less than a silence lies between them; ``seq`` and ``kind`` are of the last event."""
    rows = rows.sort_values(["run_id", "start", "end", "seq"], ignore_index=True)
    until = rows.groupby("run_id", sort=False)["end"].cummax()
    opens = (rows["run_id"] != rows["run_id"].shift()) | (rows["start"] - until.shift() > silence)
    rows["stretch"] = opens.cumsum()
    last = rows.sort_values(["stretch", "end", "seq"]).drop_duplicates("stretch", keep="last")
    return last.assign(start=rows["start"][opens].to_numpy())[["run_id", *STRETCH]]


class Silences(StatefulProcessor):
    """The ends of a run's stretches as they change: new ends, and ends that later events took back (``gone``)."""

    def __init__(self, silence: int) -> None:
        self.silence = silence

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.stretches = handle.getValueState(
            "stretches", "start array<bigint>, end array<bigint>, seq array<bigint>, kind array<string>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        held = self.stretches.get() if self.stretches.exists() else ((), (), (), ())
        before = pd.DataFrame(dict(zip(STRETCH, map(list, held), strict=True))).assign(run_id=key[0])
        parts = [x for x in (before, *rows) if len(x)]
        after = join_stretches(pd.concat(parts, ignore_index=True), self.silence)
        old, new = (set(zip(x["end"], x["seq"], x["kind"], strict=True)) for x in (before, after))
        ends = set(after["end"])
        changes = [(*e, False) for e in new - old] + [(*e, True) for e in old - new if e[0] not in ends]
        now = tuple(after[c].tolist() for c in STRETCH)
        if now != tuple(map(list, held)):
            self.stretches.update(now)
        if changes:
            yield pd.DataFrame(changes, columns=["end", "seq", "kind", "gone"]).assign(run_id=key[0])


def silence_changes(events: DataFrame, seconds: int) -> DataFrame:
    """A stream of ``run_id``, ``end``, ``seq``, ``kind`` and ``gone``, see :class:`Silences`; times are in microseconds.

    Each task first joins the events of its own part of the stream, so that few rows of a busy run meet in one task.
    """
    silence = seconds * 1_000_000

    def joined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield join_stretches(frame, silence)

    ts = F.unix_micros(F.col("ts").cast("timestamp"))
    rows = events.select("run_id", ts.alias("start"), ts.alias("end"), "seq", "kind")
    return rows.mapInPandas(joined, rows.schema).groupBy("run_id").transformWithStateInPandas(
        Silences(silence), "run_id string, end bigint, seq bigint, kind string, gone boolean", "Append", "None")


def silent_runs(changes: DataFrame, seconds: int, ended: list[str]) -> DataFrame:
    """Every silence of a run that hadn't ended, from all changes so far.

    The last event of all is the end of some stretch. Runs are silent if they ended more than ``seconds`` before it.
    """
    ends = changes.groupBy("run_id", "end").agg(F.max_by("kind", "seq").alias("last_kind"), F.max("seq").alias("last_seq"),
                                                F.bool_or("gone").alias("gone")).filter("not gone")
    latest = changes.agg(F.max("end")).first()[0] or 0
    silent = ends.filter((F.col("end") < latest - seconds * 1_000_000) & ~F.col("last_kind").isin(ended))
    return silent.select("run_id", F.timestamp_micros("end").alias("silent_since"), "last_seq", "last_kind")
