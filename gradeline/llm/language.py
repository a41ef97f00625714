"""Language identification by prediction by partial matching.

Each language has byte contexts of up to three bytes with the counts of the
bytes that followed them in its training texts. A byte that a context never
saw is coded by an escape and the next shorter context. With frozen counts the
code length of a byte depends only on the three bytes before it, so a text is
scored exactly from the counts of its four-byte runs. The language that codes
a text in the fewest bits is predicted.

A text that is null or has no letter is ``und`` with score 0, and so is every text
if no training text has a language. Equal code lengths go to the first language by
name. Texts are scored whole, however long, and repeated texts alike. Without
documents there are no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeline.llm.text import byte_classes, raw_text, slices

ORDER = 3
#: Training texts per language, about; whole texts are taken.
SAMPLE_PER_LANGUAGE = 400
UNKNOWN = "und"

_LETTERS = byte_classes([*range(65, 91), *range(97, 123), *range(128, 256)], lower=True)


def byte_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each letter byte, or space between words, with the three before it as one integer; and row offsets."""
    shown = _LETTERS[data]
    shown[shown == 0] = 32
    keep = np.ones(len(shown), dtype=bool)
    keep[1:] = (shown[1:] != 32) | (shown[:-1] != 32)
    starts = offsets[:-1][offsets[:-1] < len(shown)]
    keep[starts] = shown[starts] != 32
    kept = np.concatenate([[0], np.cumsum(keep)])[offsets]
    shown = shown[keep].astype(np.uint32)
    codes, place = shown.copy(), np.arange(len(shown)) - np.repeat(kept[:-1], np.diff(kept))
    for back in range(1, ORDER + 1):
        before = np.full(len(shown), 32, dtype=np.uint32)
        before[back:] = shown[:-back]
        before[place < back] = 32
        codes |= before << np.uint32(8 * back)
    return codes, kept


@dataclass(frozen=True)
class ContextTrees:
    """Frozen statistics of all languages.

    ``runs[k]`` holds the sorted runs of k context bytes and a byte that any
    language saw, ``bits[k]`` their code lengths by language. ``contexts[k]``
    and ``escapes[k]`` hold the same for leaving a context.
    """

    languages: list[str]
    runs: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def code_lengths(self, codes: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits of each run's last byte given those before it; one column per language."""
        if order < 0:
            return np.full((len(codes), len(self.languages)), 8.0)
        at, known = _find(self.runs[order], codes)
        out = np.empty((len(codes), len(self.languages)))
        out[known] = self.bits[order][at[known]]
        new = codes[~known]
        if len(new):
            at, seen = _find(self.contexts[order], new >> np.uint32(8))
            shorter = new & np.uint32((1 << 8 * order) - 1)
            out[~known] = np.where(seen[:, None], self.escapes[order][at], 0.0) + self.code_lengths(shorter, order - 1)
        return out


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def train(texts: dict[str, pa.Array]) -> ContextTrees:
    """Count every context of the training texts of each language."""
    languages = sorted(texts)
    if not languages:
        return ContextTrees([], [], [], [], [])
    codes = [byte_runs(*raw_text(texts[name]))[0] for name in languages]
    trees = ContextTrees(languages, [], [], [], [])
    for order in range(ORDER + 1):
        mask = np.uint32((1 << 8 * (order + 1)) - 1)
        counted = [np.unique(c & mask, return_counts=True) for c in codes]
        runs = np.unique(np.concatenate([r for r, _ in counted]))
        contexts = np.unique(runs >> np.uint32(8))
        bits, escapes = np.zeros((len(runs), len(languages))), np.zeros((len(contexts), len(languages)))
        owner = np.searchsorted(contexts, runs >> np.uint32(8))
        shorter = trees.code_lengths(runs & np.uint32((1 << 8 * order) - 1), order - 1)
        for k, (seen, n) in enumerate(counted):
            count = np.zeros(len(runs))
            count[np.searchsorted(runs, seen)] = n
            total = np.bincount(owner, count, len(contexts))
            kinds = np.bincount(owner, count > 0, len(contexts))
            weight = np.maximum(total + kinds, 1)
            escapes[:, k] = np.log2(weight / np.maximum(kinds, 1))
            bits[:, k] = np.where(count > 0, np.log2(weight[owner] / np.maximum(count, 1)),
                                  escapes[owner, k] + shorter[:, k])
        for table, value in zip((trees.runs, trees.bits, trees.contexts, trees.escapes),
                                (runs, bits, contexts, escapes), strict=True):
            table.append(value)
    return trees


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  per_language: int = SAMPLE_PER_LANGUAGE) -> ContextTrees:
    """Learn from about ``per_language`` whole texts of each language, chosen by a hash of ``key``.

    Without labelled texts there is no language to learn.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(lang).count().collect()}
    if not sizes:
        return train({})
    share = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, per_language / n)))
    draw = F.pmod(F.xxhash64(F.lit("language"), F.col(key)), F.lit(1 << 30)) / (1 << 30)
    sample = known.where(draw < share[F.col(lang)]).select(F.col(lang).alias("lang"), F.col(text).cast("binary").alias("text"))
    table = sample.toArrow().combine_chunks()
    names = table["lang"].to_pylist()
    groups = {name: [i for i, x in enumerate(names) if x == name] for name in set(names)}
    return train({name: table["text"].take(rows).combine_chunks() for name, rows in groups.items()})


def identify(column: pa.Array, trees: ContextTrees) -> tuple[list[str], list[float]]:
    """Language and posterior probability of each text."""
    names, scores = [], []
    data, offsets = raw_text(column)
    codes, kept = byte_runs(data, offsets)
    for row, (a, b) in enumerate(zip(kept[:-1], kept[1:], strict=True)):
        runs, counts = np.unique(codes[a:b], return_counts=True)
        if not trees.languages or not _has_letter(runs, data[offsets[row]:offsets[row + 1]]):
            names.append(UNKNOWN)
            scores.append(0.0)
            continue
        bits = counts @ trees.code_lengths(runs)
        best = int(np.argmin(bits))
        names.append(trees.languages[best])
        scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
    return names, scores


def _has_letter(runs: np.ndarray, raw: np.ndarray) -> bool:
    last = runs & np.uint32(255)
    if ((last >= 97) & (last <= 122)).any():
        return True
    return bool((last >= 128).any()) and any(c.isalpha() for c in raw.tobytes().decode("utf-8", "replace"))


def predict_language(docs: DataFrame, trees: ContextTrees, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from its whole text alone."""
    model = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in slices([pa.record_batch({"text": column})], "text"):
            found = identify(part.column("text"), model.value)
            names += found[0]
            scores += found[1]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                          ["lang_pred", "score"])

    result = docs.drop("lang_pred", "score").withColumn("_language", predict(F.col(text).cast("binary")))
    return result.select(*(c for c in result.columns if c != "_language"), "_language.lang_pred", "_language.score")
