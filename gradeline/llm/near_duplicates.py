"""Near-duplicate documents by consistent weighted sampling of word shingles.

A text is its set of five-word shingles, weighted by how often it holds them and
by how few documents do. Improved consistent weighted sampling draws shingles so
that two texts draw the same one with a probability equal to their weighted
Jaccard similarity. Four draws form a band; texts that agree in a band are
candidates. Candidates are linked only if their weighted Jaccard similarity,
computed over all their shingles, is 0.8 or more. Classes are the connected
components of these links.

Document frequencies are exact for shingles that one document in a hundred or more
holds, of which there can't be many; all others are rare. A first count of shingles by
hash finds the few that can be so common, a second one counts these. Rarity moves a
weight by a quarter at most, so a large group of near copies doesn't make its own
shared text unimportant.

Exact copies are grouped before all this and never compared. A band's bucket is
first joined around one central member, the one that shares most buckets, in
rounds until one links nothing new; this makes one part of a large group of near
copies without comparing all its pairs. Members that are still in different parts
are then all compared with each other, in blocks that tasks share out.

A null text is in a class of its own. Texts without words are only grouped with
exact copies. Texts of under five words are one shingle. Texts are compared whole, however
long. Without documents there are no classes. The id of a class is
its smallest document id; further columns and repeated rows don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gradeline.llm.components import components
from gradeline.llm.storage import lookup, stored
from gradeline.llm.text import PLAIN_WORDS, mix, raw_text, runs, slices, split_words

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 14, 4
#: Part of the documents that hold a common shingle, and how much more a rare one weighs than one found in all.
COMMON, RARITY = 0.01, 0.25
#: Size of the table that finds shingles which may be common.
BUCKETS = 1 << 17
#: Candidates are compared in full if their draws agree this often; it is over three deviations below 0.8.
LIKELY = 0.6
#: About how many members of a bucket, and bytes of their shingles, a task compares with as many others at once.
MEMBERS, MEMBER_BYTES = 256, 16 << 20

_BLOCK = 4096


def _variates(size: int = 1 << 16, seed: int = 11) -> np.ndarray:
    """Rows of (r, log c, beta) as consistent weighted sampling needs them."""
    rng = np.random.default_rng(seed)
    return np.stack([rng.gamma(2, 1, size), np.log(rng.gamma(2, 1, size)), rng.random(size)]).astype(np.float32)


_R, _LOG_C, _BETA = _variates()
_STREAMS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct shingles of each text, sorted, and how often each occurs."""
    words = split_words(*raw_text(column), PLAIN_WORDS)
    hashes, at = runs(words, SHINGLE)
    cut = np.searchsorted(at, words.first)
    for row in range(len(column)):
        a, b = words.first[row], words.first[row + 1]
        if b - a >= SHINGLE:
            yield np.unique(hashes[cut[row]:cut[row + 1]], return_counts=True)
        elif b > a:
            yield mix(np.bitwise_xor.reduce(mix(words.hashes[a:b] + np.arange(b - a, dtype=np.uint64)), keepdims=True)), np.ones(1, np.int64)
        else:
            yield np.zeros(0, np.uint64), np.zeros(0, np.int64)


def _counted(docs: DataFrame, text: str, kept: np.ndarray | None) -> DataFrame:
    """Documents with a shingle of each bucket (``item`` -1: all documents), or with each shingle of the ``kept`` buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = 0, np.zeros(BUCKETS, np.int64)
        for part in slices(batches, "text"):
            rows += part.num_rows
            found = np.concatenate([s for s, _ in shingles(part.column("text"))])
            bucket = (found % np.uint64(BUCKETS)).astype(np.int64)
            if kept is None:
                total += np.bincount(bucket, minlength=BUCKETS)
            else:
                here, n = np.unique(found[kept[bucket]], return_counts=True)
                yield pa.record_batch({"item": here.view(np.int64), "n": n})
        if kept is None:
            used = np.flatnonzero(total)
            yield pa.record_batch({"item": np.append(used, -1), "n": np.append(total[used], rows)})

    return (docs.select(F.col(text).cast("binary").alias("text")).mapInArrow(count, "item bigint, n bigint")
            .groupBy("item").agg(F.sum("n").alias("n")))


def document_frequencies(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Common shingles, sorted, and the factor by which each weighs less than a rare one."""
    counted = _counted(docs, text, None).toArrow()
    bucket, n = counted["item"].to_numpy(), counted["n"].to_numpy()
    documents = int(n[bucket == -1].sum())
    least = max(2.0, COMMON * documents)
    kept = np.zeros(BUCKETS, dtype=bool)
    kept[bucket[(bucket >= 0) & (n >= least)]] = True
    common = _counted(docs, text, kept).where(F.col("n") >= least).toArrow() if kept.any() else counted.slice(0, 0)
    found, n = common["item"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(found)
    rarity = np.minimum(1, np.log(documents / n[order]) / -np.log(COMMON))
    return found[order], ((1 + RARITY * rarity) / (1 + RARITY)).astype(np.float32)


def weights(found: np.ndarray, times: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Weight of each shingle: damped count, times a factor if it is common."""
    weight = (1 + np.log(times)).astype(np.float32)
    if len(common[0]):
        at = np.minimum(np.searchsorted(common[0], found), len(common[0]) - 1)
        weight *= np.where(common[0][at] == found, common[1][at], np.float32(1))
    return weight


def draws(found: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The consistent weighted samples of one text, one 64-bit value each."""
    best, drawn = np.full(len(_STREAMS), np.inf, np.float32), np.zeros(len(_STREAMS), np.uint64)
    every = np.arange(len(_STREAMS))
    for a in range(0, len(found), _BLOCK):
        part = found[a:a + _BLOCK]
        spot = ((part[:, None] * _STREAMS) >> np.uint64(48)).astype(np.int64)
        r, beta = _R[spot], _BETA[spot]
        level = np.floor(np.log(weight[a:a + _BLOCK])[:, None] / r + beta)
        value = _LOG_C[spot] - r * (level - beta + 1)
        low = value.argmin(axis=0)
        better = value[low, every] < best
        best[better] = value[low, every][better]
        drawn[better] = mix(part[low] + level[low, every].astype(np.int64).astype(np.uint64))[better]
    return drawn


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two texts given as sorted shingles and weights."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][i], b[1][j]).sum())
    total = float(a[1].sum()) + float(b[1].sum()) - shared
    return shared / total if total else 0.0


def _sketches(docs: DataFrame, rarity) -> DataFrame:
    """Id, digest of the text, bands and draws (16 bits each) of every document."""

    def sketch(column: pa.Array) -> pa.Array:
        rows = []
        for part in slices([pa.record_batch({"text": column})], "text"):
            for found, times in shingles(part.column("text")):
                if not len(found):
                    rows.append(None)
                    continue
                drawn = draws(found, weights(found, times, rarity.value))
                bands = mix(drawn.reshape(BANDS, ROWS) * _STREAMS[:ROWS]).sum(axis=1, dtype=np.uint64)
                rows.append({"bands": mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64),
                             "draws": drawn.astype(np.uint16).tobytes()})
        return pa.array(rows, pa.struct([("bands", pa.list_(pa.int64())), ("draws", pa.binary())]))

    sketch.__annotations__ = {"column": pa.Array, "return": pa.Array}
    made = F.arrow_udf(sketch, "struct<bands:array<bigint>,draws:binary>")
    return docs.select("doc", F.md5("text").alias("digest"), made("text").alias("sketch"))


def _agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    """Share of draws that two sketches have in common."""
    x, y = (np.frombuffer(raw_text(c)[0], np.uint16).reshape(len(c), -1) for c in (a, b))
    return pa.array((x == y).mean(axis=1) if len(a) else np.zeros(0), pa.float64())


def _features(docs: DataFrame, rarity) -> DataFrame:
    """Shingles and weights of every document, as the comparison needs them."""

    def feature(column: pa.Array) -> pa.Array:
        rows = []
        for part in slices([pa.record_batch({"text": column})], "text"):
            for found, times in shingles(part.column("text")):
                weight = weights(found, times, rarity.value)
                short, at = np.unique((found >> np.uint64(24)).astype(np.uint64), return_index=True)
                rows.append(short.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes() + weight[at].tobytes())
        return pa.array(rows, pa.binary())

    feature.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return docs.select("doc", F.arrow_udf(feature, "binary")("text").alias("feature"))


def _read_feature(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    n = len(raw) // 9
    wide = np.zeros((n, 8), np.uint8)
    wide[:, :5] = np.frombuffer(raw, np.uint8, 5 * n).reshape(n, 5)
    return wide.view("<u8").ravel(), np.frombuffer(raw[5 * n:], np.float32)


def _compare(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([similarity(_read_feature(x.as_py()), _read_feature(y.as_py())) for x, y in zip(a, b, strict=True)],
                    pa.float64())


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs (a, b) that link each part of a bucket to the bucket's central member.

    ``members`` has a row for each bucket and document in it, the part that the
    document belongs to so far, and how central it is.
    """
    rank = F.struct("central", "doc")
    delegates = members.groupBy("bucket", "part").agg(F.max(rank).alias("delegate"))
    centre = delegates.groupBy("bucket").agg(F.max("delegate").alias("centre"), F.count("*").alias("parts")).where("parts > 1")
    return (delegates.join(stored(centre, "centres"), "bucket").where("delegate.doc != centre.doc")
            .select(F.least("delegate.doc", "centre.doc").alias("a"), F.greatest("delegate.doc", "centre.doc").alias("b"))
            .distinct())


def _blocks(parts: DataFrame, features: DataFrame) -> DataFrame:
    """Members of buckets with several parts, once for each pair of blocks (``i``, ``j``) that they are compared in.

    Members outside a bucket's largest part meet all others; those within it only meet the ones outside.
    """
    sizes = features.select("doc", F.length("feature").cast("long").alias("bytes"))
    split = parts.groupBy("bucket").agg(F.count("*").alias("members"), F.min("part").alias("least"), F.max("part").alias("most"))
    split = stored(split.where("members > 2 and least < most").select("bucket"), "mixed-buckets")
    apart = stored(parts.join(lookup(split), "bucket").join(sizes, "doc").select("bucket", "doc", "part", "bytes"), "apart")
    by_part = apart.groupBy("bucket", "part").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"))
    by_bucket = by_part.groupBy("bucket").agg(F.max(F.struct("n", "part", "bytes")).alias("main"),
                                              F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))

    def blocks(n: Column, size: Column) -> Column:
        return F.ceil(F.greatest(n / MEMBERS, size / MEMBER_BYTES)).cast("int")

    plan = by_bucket.select("bucket", F.col("main.part").alias("main"), blocks(F.col("main.n"), F.col("main.bytes")).alias("inner"),
                            blocks(F.col("n") - F.col("main.n"), F.col("bytes") - F.col("main.bytes")).alias("outer"))
    own = F.when(F.col("part") == F.col("main"), F.col("outer") + F.pmod(F.xxhash64("doc"), "inner")).otherwise(
        F.pmod(F.xxhash64("doc"), "outer")).cast("int")
    last = F.when(F.col("part") == F.col("main"), F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1
    return (apart.join(lookup(stored(plan, "blocks")), "bucket").select("bucket", "doc", "part", own.alias("own"), last.alias("last"))
            .select("*", F.explode(F.sequence(F.lit(0), "last")).alias("other"))
            .select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc", "part", "own"))


def _similarities(one: int, others: np.ndarray, first: np.ndarray, ids: np.ndarray, weight: np.ndarray,
                  table: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of one text with others; ``table`` is all zero and has a place for every shingle."""
    own = slice(first[one], first[one + 1])
    table[ids[own]] = weight[own]
    n = first[others + 1] - first[others]
    begin = np.cumsum(n) - n
    at = np.arange(n.sum()) + np.repeat(first[others] - begin, n)
    shared = np.add.reduceat(np.minimum(table[ids[at]], weight[at]), begin)
    total = weight[own].sum() + np.add.reduceat(weight[at], begin) - shared
    table[ids[own]] = 0
    return shared / total


def _links_between_parts(least_similarity: float):
    """A function that compares two blocks of a bucket and links their parts, each link once."""

    def link(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        own, parts = rows["own"].to_numpy(), np.unique(rows["part"].to_numpy(), return_inverse=True)[1]
        bands = rows["bands"].chunk(0).flatten().to_numpy().reshape(len(own), BANDS)
        drawn = np.frombuffer(raw_text(rows["draws"].chunk(0))[0], np.uint16).reshape(len(own), -1)
        here = np.flatnonzero(bands[0] == rows["bucket"][0].as_py())[0]
        read = [_read_feature(x.as_py()) for x in rows["feature"]]
        first = np.concatenate([[0], np.cumsum([len(found) for found, _ in read])])
        known, ids = np.unique(np.concatenate([found for found, _ in read]), return_inverse=True)
        weight, table = np.concatenate([w for _, w in read]).astype(np.float64), np.zeros(len(known))
        i, j = rows["i"][0].as_py(), rows["j"][0].as_py()
        pairs = []
        for one in np.flatnonzero(own == i):
            others = np.flatnonzero((own == j) & (parts != parts[one]))
            if i == j:
                others = others[others > one]
            # An earlier band that both share compares them there.
            others = others[~(bands[others, :here] == bands[one, :here]).any(axis=1)]
            others = others[(drawn[others] == drawn[one]).mean(axis=1) >= LIKELY]
            if not len(others):
                continue
            for other in others[_similarities(one, others, first, ids, weight, table) >= least_similarity]:
                if parts[other] != parts[one]:
                    parts[parts == parts[other]] = parts[one]
                    pairs.append((one, other))
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({"a": rows["doc"].take(pa.array(a)), "b": rows["doc"].take(pa.array(b))})

    return link


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           least_similarity: float = SIMILARITY) -> DataFrame:
    """Per document: its id and the smallest id of its class of near duplicates."""
    texts = docs.select(F.col(key).alias("doc"), F.col(text).cast("binary").alias("text"))
    rarity = docs.sparkSession.sparkContext.broadcast(document_frequencies(docs, text))
    sketches = stored(_sketches(texts, rarity), "sketches")
    copies = stored(sketches.where("digest is not null").groupBy("digest").agg(
        F.min(F.struct("doc", "sketch")).alias("first"), F.count("*").alias("n")), "copies")
    single = copies.where("first.sketch is not null").select("first.doc", "first.sketch.bands", "first.sketch.draws")
    placed = single.select("doc", F.explode("bands").alias("bucket"))
    shared = stored(placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "buckets")
    members = stored(placed.join(lookup(shared), "bucket"), "members")
    central = members.groupBy("doc").agg(F.sum(F.log2("size")).alias("central"))
    members = stored(members.join(central, "doc").select("bucket", "doc", "central"), "members")
    linked = members.select("doc").distinct()
    features = stored(_features(texts.join(lookup(stored(linked, "linked")), "doc", "left_semi"), rarity), "features")

    agreement, compare = F.arrow_udf(_typed(_agreement), "double"), F.arrow_udf(_typed(_compare), "double")

    def with_both(pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(table.select(F.col("doc").alias(side), F.col(value).alias(f"{value}_{side}")), side)
        return pairs

    links, roots, tried = None, None, None
    while True:
        parts = members.withColumn("part", F.col("doc")) if roots is None else (
            members.join(roots.withColumnRenamed("node", "doc"), "doc", "left")
            .select("bucket", "doc", "central", F.coalesce("root", "doc").alias("part")))
        pairs = _candidates(parts)
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        likely = with_both(pairs, single, "draws").where(agreement("draws_a", "draws_b") >= LIKELY).select("a", "b")
        new = stored(with_both(stored(likely, "likely"), features, "feature")
                     .where(compare("feature_a", "feature_b") >= least_similarity).select("a", "b"), "new-links")
        if new.isEmpty():
            break
        links = new if links is None else links.union(new)
        tried = pairs if tried is None else tried.union(pairs)
        roots = components(links)
    kind = members.schema["doc"].dataType.simpleString()
    compared = _blocks(stored(parts, "parts"), features).join(single, "doc").join(features, "doc")
    new = stored(compared.groupBy("bucket", "i", "j").applyInArrow(
        _links_between_parts(least_similarity), f"a {kind}, b {kind}"), "new-links")
    if not new.isEmpty():
        roots = components(new if links is None else links.union(new))
    classes = sketches.select("doc", "digest").join(
        copies.where("n > 1").select("digest", F.col("first.doc").alias("first")), "digest", "left")
    classes = classes.select("doc", F.coalesce("first", "doc").alias("node"))
    if roots is not None:
        classes = classes.join(lookup(roots), "node", "left")
        return classes.select(F.col("doc").alias("doc_id"), F.coalesce("root", "node").alias("class_id"))
    return classes.select(F.col("doc").alias("doc_id"), F.col("node").alias("class_id"))


def _typed(f):
    f.__annotations__ = {"a": pa.Array, "b": pa.Array, "return": pa.Array}
    return f


def remove_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each class, with all its columns."""
    classes = near_duplicate_classes(docs, key, text).where("doc_id != class_id").select(F.col("doc_id").alias("_gone"))
    return docs.join(lookup(stored(classes, "duplicates")), F.col(key) == F.col("_gone"), "left_anti")
