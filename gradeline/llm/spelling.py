"""Grouping of spelling variants: words that one edit turns into each other.

An edit inserts, deletes or replaces one character, so it changes the letter counts
of a word by at most two, and leaves those of its first or of its last half alone.
Words are therefore dealt to tasks by length and the letter counts of one half, once
for each half. A task puts its words in a k-d tree over the letter counts of both
halves and looks for the neighbours of every word, once among words of the same length
and once among those longer by one. Boxes further away than an edit reaches are pruned; the
pairs that are left are compared letter by letter.

Half of a word is common to few others, but should a half be shared by more than
``CROWDED`` words, these are dealt to several tasks, each of which looks all of them up
in its own share. No pair is lost.

Words are runs of Latin letters. Null texts and texts without letters have none. A word
that occurs once or has fewer than seven characters is not grouped. A word whose
neighbours are equally frequent takes the first in code-point order. Repeated rows of
documents count each time. Without documents there are no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeline.llm.storage import lookup, stored

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LENGTH = 7
LEAST_COUNT = 2
#: How many times as frequent a form must be as its variant.
FORM_RATIO = 10
#: Words, about, that a task puts in one tree.
TREE_WORDS = 20_000
CROWDED = 200_000
#: Words in a leaf of the tree, and pairs compared letter by letter at a time.
LEAF = 48
PAIRS = 1 << 18

#: Bits of letters that a half has at least once.
_PLAIN = np.arange(64) % 32 < 26
_ONE = np.uint64(1)


def latin_words(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST_LENGTH) -> DataFrame:
    """``key`` and ``word`` of every run of at least ``least`` Latin letters, with A-Z lowered."""
    upper = "".join(map(chr, range(65, 91)))
    runs = F.explode(F.regexp_extract_all(F.col(text), F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0)))
    return docs.select(F.col(key).alias("key"), runs.alias("word")).select("key", F.translate("word", upper, upper.lower()).alias("word"))


def letter_code(letters: np.ndarray, half: int) -> np.ndarray:
    """Letter counts of both halves of each word as 64 bits.

    A letter of a half sets its own bit the first time, and flips one of six
    shared bits each further time, as letters beyond z do. An edit changes two
    bits at most.
    """
    code = np.zeros(len(letters), dtype=np.uint64)
    for start, end, shift in ((0, half, 0), (half, letters.shape[1], 32)):
        for k in range(start, end):
            letter = letters[:, k].astype(np.int64)
            times = (letters[:, start:k] == letters[:, k:k + 1]).sum(axis=1)
            plain = (times == 0) & (letter >= 97) & (letter <= 122)
            code ^= _ONE << (np.where(plain, letter - 97, 26 + (letter + 7 * times) % 6) + shift).astype(np.uint64)
    return code


class Search:
    """Pairs of looked-up words and tree words that one edit in one half can turn into each other."""

    def __init__(self, sought: np.ndarray, found: np.ndarray, changed: int, longer: bool) -> None:
        self.sought, self.found, self.longer, self.reach = sought, found, longer, 1 if longer else 2
        self.changed = np.uint64(0xFFFFFFFF) << np.uint64(32 * changed)
        self.weights = _PLAIN * np.where(np.arange(64) // 32 == changed, 0.5, 1.0)

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in ``sought`` and ``found``, leaf by leaf."""
        left = np.full(len(self.sought), 2 if self.longer else 3, dtype=np.uint8)
        todo = [(np.arange(len(self.sought)), left, np.arange(len(self.found)))]
        while todo:
            who, left, where = todo.pop()
            if not len(who) or not len(where):
                continue
            bit = self._cut(self.found[where]) if len(where) > LEAF else None
            if bit is None:
                yield from self._compare(who, where)
                continue
            inside = (self.found[where] >> bit & _ONE).astype(bool)
            has = (self.sought[who] >> bit & _ONE).astype(bool)
            free = bool(self.changed >> bit & _ONE)
            for side in (True, False):
                # A word may gain one letter (2) and lose one (1), each once, and in the changed half only.
                step = 2 if side else 1
                crosses = has != side
                goes = ~crosses | (left & step > 0) if free else ~crosses
                todo.append((who[goes], np.where(crosses, left & ~np.uint8(step), left)[goes], where[inside == side]))

    def _cut(self, found: np.ndarray) -> np.uint64 | None:
        """The letter that cuts the words most evenly; one of the unchanged half if that is nearly as good."""
        some = found[::max(1, len(found) // 512)]
        shares = np.unpackbits(some.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").mean(axis=0)
        even = np.minimum(shares, 1 - shares) * self.weights
        best = int(even.argmax())
        return np.uint64(best) if even[best] > 0 else None

    def _compare(self, who: np.ndarray, where: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rows = max(1, PAIRS // len(where))
        for k in range(0, len(who), rows):
            part = who[k:k + rows]
            apart = self.sought[part][:, None] ^ self.found[where]
            near, at = np.nonzero(np.bitwise_count(apart) <= self.reach)
            same = apart[near, at] & ~self.changed == 0
            yield part[near[same]], where[at[same]]


def replaced(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The only place in which words of equal length differ; -1 if there is none or another."""
    apart = a != b
    return np.where(apart.sum(axis=1) == 1, apart.argmax(axis=1), -1)


def inserted(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Where a letter put into ``a`` gives ``b``, the last such place; -1 if there is none."""
    size = a.shape[1]
    ahead = np.append(a != b[:, :size], np.ones((len(a), 1), bool), axis=1).argmax(axis=1)
    behind = np.append(a[:, ::-1] != b[:, :0:-1], np.ones((len(a), 1), bool), axis=1).argmax(axis=1)
    return np.where(ahead + behind >= size, ahead, -1)


def _gathered(pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of many leaves in blocks of about ``PAIRS``."""
    held, size = [], 0
    for pair in pairs:
        held.append(pair)
        size += len(pair[0])
        if size >= PAIRS:
            yield tuple(np.concatenate(x) for x in zip(*held, strict=True))
            held, size = [], 0
    if size:
        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))


def neighbours(words: np.ndarray, size: int, own: np.ndarray, changed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words and their neighbours, both ways, by an edit in one half.

    ``words`` are bytes of ``size`` or ``size + 1`` letters. Those of ``own`` are in the tree.
    """
    half = size // 2
    lengths = np.char.str_len(words)
    sought, longer = np.flatnonzero(lengths == size), np.flatnonzero(own & (lengths == size + 1))
    letters = words[sought].astype(f"S{size}").view(np.uint8).reshape(-1, size)
    code = letter_code(letters, half)
    held = np.flatnonzero(own[sought])
    for a, b in _gathered(Search(code, code[held], changed, False).pairs()):
        b = held[b]
        place = replaced(letters[a], letters[b])
        good = (place >= 0) & ((place < half) == (changed == 0))
        yield sought[a[good]], sought[b[good]]
    more = words[longer].astype(f"S{size + 1}").view(np.uint8).reshape(-1, size + 1)
    # The longer word's first half has one letter more if that is where it was put in.
    for a, b in _gathered(Search(code, letter_code(more, half + (changed == 0)), changed, True).pairs()):
        place = inserted(letters[a], more[b])
        good = (place >= 0) & ((place < half) == (changed == 0))
        a, b = sought[a[good]], longer[b[good]]
        yield np.concatenate([a, b]), np.concatenate([b, a])


def _task(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    changed, size = key[0].as_py(), key[1].as_py()
    words = np.array([w.encode("latin-1") for w in table.column("word").to_pylist()], dtype=f"S{size + 1}")
    found = list(neighbours(words, size, table.column("own").to_numpy(), changed))
    a, b = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
    near = table.select(["word", "n"]).take(pa.array(b))
    return pa.table({"word": table.column("word").take(pa.array(a)), "near": near.column("word"), "near_n": near.column("n")})


def near_words(words: DataFrame) -> DataFrame:
    """Every pair of distinct words one edit apart, both ways: ``word``, ``near`` and ``near_n``, from ``word`` and ``n``."""
    length = F.length("word")
    half = F.floor(F.col("size") / 2).cast("int")
    # A word is looked up among those of its own length and the next, and found by those of the length before.
    rows = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).select(
        "*", F.explode(F.array(F.lit(0), F.lit(1))).alias("changed"))
    kept = F.when(F.col("changed") == 1, F.substring("word", F.lit(1), half)).otherwise(
        F.substring("word", half + 1 + F.when(length > F.col("size"), 1).otherwise(0), length))
    rows = rows.withColumn("half", F.xxhash64("changed", "size", F.array_join(F.array_sort(F.split(kept, "")), "")))
    crowded = stored(rows.groupBy("half").count().where(F.col("count") > CROWDED).select(
        "half", F.ceil(F.col("count") / TREE_WORDS).cast("int").alias("shares")), "crowded-halves")
    rows = rows.join(lookup(crowded), "half", "left").withColumn(
        "mine", F.pmod(F.hash("word"), F.coalesce("shares", F.lit(1))))
    sought = length == F.col("size")
    rows = rows.withColumn("share", F.explode(F.when(
        sought & F.col("shares").isNotNull(), F.sequence(F.lit(0), F.col("shares") - 1)).otherwise(F.array("mine"))))
    trees = words.count() // TREE_WORDS + 1
    return rows.select("changed", "size", "share", F.pmod("half", F.lit(trees)).alias("tree"), "word", "n",
                       (F.col("share") == F.col("mine")).alias("own")).groupBy("changed", "size", "tree", "share").applyInArrow(
        _task, "word string, near string, near_n bigint")


def group_variants(words: DataFrame) -> DataFrame:
    """Per word of ``word`` and ``n``: its form, the root that forms lead to, and how many neighbours it has.

    The form of a word is its most frequent neighbour, if that is at least ``FORM_RATIO`` times as frequent.
    """
    words = stored(words, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    has = -F.col("best.less") >= FORM_RATIO * F.col("n")
    result = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(has, F.col("best.form")).alias("form"),
        F.when(has, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = result.where("form is not null").select("word", F.col("form").alias("root"))
    most = result.agg(F.max("n")).first()[0] or 1
    # Each form is ten times as frequent, which bounds the steps to a root; every round doubles those taken.
    for _ in range(len(str(most)).bit_length()):
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return result.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def count_words(words: DataFrame) -> DataFrame:
    """Distinct values of ``word`` that are long and frequent enough to be grouped, with their number ``n``."""
    return words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= LEAST_COUNT)
