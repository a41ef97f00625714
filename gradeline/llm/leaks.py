"""Benchmark decontamination by winnowed fingerprints.

Texts are runs of words: ASCII letters in lower case, digits and all non-ASCII
characters. A benchmark item occurs in a document where ten of its consecutive
words do, or all of them if it has fewer.

Winnowing keeps the smallest five-word hash of every window of six. Two texts
that share ten words keep the same fingerprint inside them, so joining the
fingerprints of documents with those of the benchmark misses no shared run.
Each hit is then extended to the ten-word windows around it, which must be
equal as a whole. Items of under ten words are looked up at their full length.

Documents stay where they are: the benchmark travels to them in blocks of at
most ``BLOCK_WORDS`` words, one block at a time.

A null or wordless text has no words and no hits. Items without an id or
without words take no part; items that share an id count once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeline.llm.storage import stored
from gradeline.llm.text import PLAIN_WORDS, Words, raw_text, runs, slices, split_words

SPAN = 10
GRAM = 5
#: Words of benchmark items that are sent to the executors at a time.
BLOCK_WORDS = 2_000_000

FOUND = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"
_FOUND = pa.struct([("n_words", pa.int64()),
                    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    ("items", pa.list_(pa.string()))])


def winnow(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of texts: the smallest hash of each window of runs, and where that run starts."""
    hashes, at = runs(words, GRAM)
    width = SPAN - GRAM + 1
    if len(hashes) < width:
        return hashes[:0], at[:0]
    windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
    whole = at[width - 1:] - at[:len(windows)] == width - 1  # windows that don't cross into the next text
    chosen = np.unique((windows.argmin(axis=1) + np.arange(len(windows)))[whole])
    return hashes[chosen], at[chosen]


class BenchmarkIndex:
    """Fingerprints and full windows of a block of items, sorted for lookup."""

    def __init__(self, ids: list[str], texts: list[str]):
        self.ids = np.array(ids, dtype=object)
        words = split_words(*raw_text(pa.array(texts, pa.string())), PLAIN_WORDS)
        self.fingerprints = np.unique(winnow(words)[0])
        owner, count = words.owner(), np.diff(words.first)
        self.windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in sorted({min(int(n), SPAN) for n in count if n}):
            hashes, at = runs(words, length)
            fits = np.minimum(count[owner[at]], SPAN) == length
            pairs = np.unique(np.rec.fromarrays([hashes[fits], owner[at][fits]], names="hash,item"))
            self.windows[length] = pairs["hash"].copy(), pairs["item"].copy()

    def occurrences(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Windows of items found in documents: length, first word of each, and item."""
        for length, (known, items) in self.windows.items():
            hashes, at = runs(words, length)
            if length == SPAN:
                fingerprints, place = winnow(words)
                place = place[np.isin(fingerprints, self.fingerprints)]
                near = np.zeros(len(words.hashes) + SPAN, dtype=bool)
                for back in range(SPAN - GRAM + 1):
                    near[np.maximum(place - back, 0)] = True
                hashes, at = hashes[near[at]], at[near[at]]
            low, high = np.searchsorted(known, hashes), np.searchsorted(known, hashes, side="right")
            count = high - low
            rank = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
            yield length, np.repeat(at, count), items[np.repeat(low, count) + rank]

    def scan(self, column: pa.Array, earlier: pa.Array) -> pa.Array:
        """Words, hit spans and items of each text, added to what earlier blocks found."""
        words = split_words(*raw_text(column), PLAIN_WORDS)
        hit = np.zeros(len(words.hashes) + 1, dtype=bool)
        owner, first = words.owner(), words.first
        items: dict[int, set[str]] = {}
        for row, before in enumerate(earlier.to_pylist() if earlier.null_count < len(earlier) else []):
            if before and before["items"]:
                items[row] = set(before["items"])
                for span in before["spans"]:
                    hit[first[row] + span["start"]:first[row] + span["end"]] = True
        for length, at, found in self.occurrences(words):
            for k in range(length):
                hit[at + k] = True
            for pair in np.unique(np.stack([owner[at], found]), axis=1).T if len(at) else ():
                items.setdefault(int(pair[0]), set()).add(self.ids[pair[1]])
        rows = [{"n_words": int(n), "spans": [], "items": []} for n in np.diff(first)]
        for row, names in items.items():
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit[first[row]:first[row + 1]], [0]]).astype(np.int8)))
            rows[row]["spans"] = [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]
            rows[row]["items"] = sorted(names)
        return pa.array(rows, _FOUND)


def index_blocks(items: DataFrame, key: str, text: str, block_words: int) -> Iterator[BenchmarkIndex]:
    """Indexes over the items, each of at most ``block_words`` words or one item."""
    ids, texts, held = [], [], 0
    rows = items.select(F.col(key).cast("string"), F.col(text)).where(f"`{key}` is not null and `{text}` is not null")
    for name, value in rows.toLocalIterator():
        size = len(value) // 2 + 1
        if ids and held + size > block_words:
            yield BenchmarkIndex(ids, texts)
            ids, texts, held = [], [], 0
        ids.append(name)
        texts.append(value)
        held += size
    yield BenchmarkIndex(ids, texts)


def _scan_block(shared: Broadcast) -> Callable[..., Column]:
    @F.arrow_udf(FOUND)
    def scan(column: pa.Array, earlier: pa.Array) -> pa.Array:
        batch = pa.record_batch({"text": column, "earlier": earlier})
        parts = [shared.value.scan(x.column("text"), x.column("earlier")) for x in slices([batch], "text")]
        return pa.concat_arrays(parts) if parts else pa.array([], _FOUND)

    return scan


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
               item_text: str = "text", found: str = "leaks", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add a struct column ``found``: number of words, spans of hit words, and ids of the items that occur."""
    result = docs.withColumn(found, F.lit(None).cast(FOUND))
    for n, index in enumerate(index_blocks(items, item_key, item_text, block_words)):
        if n:
            result = stored(result, "leaks")
        scan = _scan_block(docs.sparkSession.sparkContext.broadcast(index))
        result = result.withColumn(found, scan(F.col(text).cast("binary"), F.col(found)))
    return result


def leak_report(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: words, words hit, items that occur (number and digest of their ids) and the verdict."""
    rows = find_leaks(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")), items)
    hit = F.aggregate("leaks.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return (rows.select("doc_id", F.col("leaks.n_words").alias("n_words"), hit.alias("n_hit"),
                        F.size("leaks.items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def remove_leaks(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """Keep the documents in which no benchmark item occurs, with their own columns."""
    rows = find_leaks(docs, items, text, found="_leaks")
    return rows.where(F.size("_leaks.items") == 0).drop("_leaks")
