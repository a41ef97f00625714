"""Substring deduplication by sliding spans of sentences.

Every run of three consecutive sentences is hashed, every run of two long
ones, and every very long one alone. Runs that occur more than once anywhere keep their first occurrence, in
order of document key and then place in the text. Every sentence inside a later
occurrence is removed.

Sentences end at a full stop, exclamation or question mark before white space,
also with quotes, brackets or other marks in between, at a full stop of another
script, or at a line break. They are compared by their words, without case and
ASCII punctuation. Three sentences of under eight words, two of under sixteen, or
one of under twenty-four say too little to be compared. Chinese and Japanese have
no spaces, so two of their characters count as a word.

A null text stays null. A later text that only repeats others becomes empty. Texts are compared
whole, however long. Rows that share a key count as one document: their first occurrences all
stay. Without documents there are no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeline.llm.storage import lookup, stored
from gradeline.llm.text import PLAIN_WORDS, Words, powers, raw_text, runs, slices, split_words

#: Sentences of a run, and how many words such a run needs to be compared.
RUNS = ((1, 24), (2, 16), (3, 8))

_END = np.isin(np.arange(256), list(b".!?"))
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
#: Full stops and question marks of other scripts, which need no white space after them, with closing quotes and brackets.
_STOP, _CLOSING = (b"(?:%s)" % b"|".join(c.encode() for c in marks) for marks in ("。！？｡।॥؟۔։።။។", "」』”’）》】"))
_STOPS, _LEADING = re.compile(_STOP + _CLOSING + b"*"), re.compile(_CLOSING + b"+")
_STEP = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class Sentences:
    """Sentences with a word: as ``Words``, and the number of words of each."""

    items: Words
    n_words: np.ndarray


def _ended(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether a sentence ends in each gap between two words: at a line break, or a mark with white space after it."""
    lines, marks, spaces = (np.flatnonzero(x) for x in (data == 10, _END[data], _SPACE[data]))
    broken = np.searchsorted(lines, begin) < np.searchsorted(lines, end)
    first_mark = np.append(marks, len(data))[np.searchsorted(marks, begin)]
    last_space = np.append(spaces, -1)[np.searchsorted(spaces, end) - 1]
    return broken | (first_mark < last_space)


def _broken_lines(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The texts with line breaks for full stops of other scripts and their closing marks.

    Closing marks at the start of a text belong to no stop of the text before it.
    """
    raw = data.tobytes()
    lines = np.frombuffer(_STOPS.sub(lambda m: b"\n" * len(m[0]), raw), np.uint8).copy()
    starts = offsets[1:-1][offsets[1:-1] < len(data)]
    for start in starts[lines[starts] != data[starts]]:
        if leading := _LEADING.match(raw, start):
            lines[start:leading.end()] = data[start:leading.end()]
    return lines


def split_sentences(data: np.ndarray, offsets: np.ndarray) -> Sentences:
    """Find the sentences of each text, whatever texts lie beside it, and hash their words."""
    data = _broken_lines(data, offsets)
    words = split_words(data, offsets, PLAIN_WORDS)
    count = len(words.hashes)
    if not count:
        return Sentences(words, np.zeros(0, np.int64))
    opens = np.ones(count, dtype=bool)
    opens[1:] = _ended(data, words.ends[:-1], words.starts[1:])
    opens[words.first[words.first < count]] = True
    begin = np.flatnonzero(opens)
    n_words = np.diff(np.append(begin, count))
    within = np.arange(count) - np.repeat(begin, n_words)
    hashes = np.add.reduceat(words.hashes * powers(_STEP, int(n_words.max()))[within], begin)
    starts = words.starts[begin]
    # First bytes of the characters from U+3000 to U+9FFF.
    unspaced = np.concatenate([[0], np.cumsum((data >= 0xE3) & (data <= 0xE9))])
    n_words = np.add.reduceat(np.maximum(1, (unspaced[words.ends] - unspaced[words.starts]) // 2), begin)
    return Sentences(Words(hashes, starts, words.ends[np.append(begin[1:], count) - 1], np.searchsorted(begin, words.first)), n_words)


def _sentence_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        found = split_sentences(*raw_text(part.column("text")))
        total = np.concatenate([[0], np.cumsum(found.n_words)])
        for size, least_words in RUNS:
            hashes, at = runs(found.items, size)
            enough = total[at + size] - total[at] >= least_words
            hashes, at = hashes[enough], at[enough]
            owner = found.items.owner()[at]
            yield pa.record_batch({
                "run": hashes.view(np.int64), "key": part.column("key").take(pa.array(owner)),
                "first": pa.array(at - found.items.first[owner], pa.int32()),
                "size": pa.array(np.full(len(at), size), pa.int32())})


def repeated_runs(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Runs that are not the first of their kind: ``key``, index of the first sentence and number of sentences."""
    kind = docs.schema[key].dataType.simpleString()
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    found = stored(texts.mapInArrow(_sentence_runs, f"run bigint, key {kind}, first int, size int"), "sentence-runs")
    place = F.struct("key", "first")
    firsts = (found.groupBy("run").agg(F.min(place).alias("kept"), F.max(place).alias("last"))
              .where("kept < last").select("run", "kept"))
    return found.join(lookup(stored(firsts, "first-runs")), "run").where(place > F.col("kept")).select("key", "first", "size")


def _cut(column: pa.Array, repeated: pa.Array) -> pa.Array:
    rows = []
    for value, spans in zip(column, repeated, strict=True):
        raw = value.as_py() or b""
        found = split_sentences(*raw_text(pa.array([raw], pa.binary())))
        gone = np.zeros(len(found.n_words), dtype=bool)
        for span in spans.as_py() or []:
            gone[span["first"]:span["first"] + span["size"]] = True
        starts = np.append(found.items.starts, len(raw))
        kept = [raw[:starts[0]], *(raw[starts[k]:starts[k + 1]] for k in np.flatnonzero(~gone))]
        rows.append({"text": b"".join(kept).decode("utf-8", "replace"), "n_removed": int(gone.sum())})
    return pa.array(rows, pa.struct([("text", pa.string()), ("n_removed", pa.int64())]))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, the text without repeated passages, and how many sentences were removed."""
    removed = repeated_runs(docs, key, text).groupBy("key").agg(
        F.collect_set(F.struct("first", "size")).alias("repeated"))
    rows = (docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
            .join(removed, F.col("doc_id") == F.col("key"), "left").drop("key"))
    hit = F.col("repeated").isNotNull()
    remove = F.arrow_udf(_cut, "struct<text:string,n_removed:bigint>")
    cut = rows.withColumn("cut", remove(F.when(hit, F.col("text").cast("binary")), F.col("repeated")))
    return cut.select("doc_id", F.when(hit, F.col("cut.text")).otherwise(F.col("text")).alias("text"),
                      F.when(hit, F.col("cut.n_removed")).otherwise(0).alias("n_removed"))
