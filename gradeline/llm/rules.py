"""Quality rules: text statistics and decision lists learned from labelled documents.

A decision list is an ordered set of rules, each a conjunction of thresholds
on statistics such as ``upper_share > 0.4``. Sequential covering learns it: a
rule is grown on one part of the labelled rows, pruned on another, and the
rows it covers are set aside before the next rule. The list becomes one
ordered Spark ``CASE`` expression.

A null text has no words. Documents without a label only take part in the
application of the rules.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeline.llm.text import SPACED_WORDS, raw_text, runs, slices, split_words, sums

#: Labelled documents that rules are learned from at most.
LABELLED_ROWS = 20_000

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks",
              "n_lines", "n_short_words")

#: What rules may test, from the statistics of a text.
FEATURES = {
    "words": "cast(n_words as double)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "mark_share": "n_marks / greatest(word_chars, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "short_word_share": "n_short_words / greatest(n_words, 1)",
}

_SPACE = b" \t\n\r\x0b\x0c"


def _flags(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


_SYMBOLS, _UPPER = _flags(b"#*$%&|<>"), _flags(bytes(range(65, 91)))
_MARKS = _flags(bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,"))


def _repeated_words(words, n: int = 3) -> np.ndarray:
    """Per text, the words inside a run of ``n`` words that the text holds twice or more."""
    hashes, at = runs(words, n)
    owner = words.owner()
    hashes = hashes ^ (owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(hashes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    inside = np.zeros(len(words.hashes) + n, dtype=bool)
    if len(twice):
        place = np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)
        hit = at[twice[place] == hashes]
        for k in range(n):
            inside[hit + k] = True
    return sums(inside[:len(words.hashes)], words.first)


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[list[int], list[int]]:
    """Per text, lines with a word, and those of them equal to an earlier line."""
    raw, counted, repeated = data.tobytes(), [], []
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        lines = [x for x in raw[a:b].split(b"\n") if x.strip(_SPACE)]
        counted.append(len(lines))
        repeated.append(len(lines) - len(set(lines)))
    return counted, repeated


def measure(column: pa.Array) -> pa.StructArray:
    """The statistics of each text."""
    data, offsets = raw_text(column)
    words = split_words(data, offsets, SPACED_WORDS)
    spaces = _flags(_SPACE)
    short = np.zeros(len(words.hashes), dtype=bool)
    short[words.ends - words.starts <= 2] = True
    lines, repeated = _lines(data, offsets)
    values = {
        "n_words": np.diff(words.first),
        "word_chars": sums(~spaces[data] & (data & 0xC0 != 0x80), offsets),
        "n_symbols": sums(_SYMBOLS[data], offsets),
        "n_dup_lines": repeated,
        "n_repeat_words": _repeated_words(words),
        "n_upper": sums(_UPPER[data], offsets),
        "n_marks": sums(_MARKS[data], offsets),
        "n_lines": lines,
        "n_short_words": sums(short, words.first),
    }
    return pa.StructArray.from_arrays([pa.array(values[k], pa.int64()) for k in STATISTICS], list(STATISTICS))


def text_statistics(text: str = "text") -> Column:
    """A struct of ``STATISTICS`` of each whole text."""

    @F.arrow_udf("struct<" + ",".join(f"{k}:bigint" for k in STATISTICS) + ">")
    def statistics(column: pa.Array) -> pa.Array:
        parts = [measure(x.column("text")) for x in slices([pa.record_batch({"text": column})], "text")]
        return pa.concat_arrays(parts) if parts else measure(column)

    return statistics(F.col(text).cast("binary"))


@dataclass(frozen=True)
class Rule:
    """Thresholds that must all hold: (feature, above, value)."""

    tests: tuple[tuple[str, bool, float], ...]

    def covers(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        held = np.ones(len(next(iter(rows.values()))), dtype=bool)
        for name, above, value in self.tests:
            held &= rows[name] > value if above else rows[name] <= value
        return held

    def condition(self) -> Column:
        held = F.lit(True)
        for name, above, value in self.tests:
            feature = F.expr(FEATURES[name])
            held = held & (feature > value if above else feature <= value)
        return held


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray, cuts: int = 24, most: int = 4) -> Rule:
    """Add the threshold with the largest information gain until no good row is covered."""
    rule, held = Rule(()), np.ones(len(bad), dtype=bool)
    while len(rule.tests) < most and (held & ~bad).any():
        p, n = (held & bad).sum(), (held & ~bad).sum()
        best, gain = None, 1e-9
        for name, values in rows.items():
            for value in np.unique(np.quantile(values[held], np.linspace(0, 1, cuts + 1))):
                for above in (True, False):
                    now = held & (values > value if above else values <= value)
                    hits, misses = (now & bad).sum(), (now & ~bad).sum()
                    if hits and (won := hits * (np.log2(hits / (hits + misses)) - np.log2(p / (p + n)))) > gain:
                        best, gain = (name, above, float(value)), won
        if best is None:
            break
        rule = Rule((*rule.tests, best))
        held &= Rule((best,)).covers(rows)
    return rule


def _worth(rule: Rule, rows: dict[str, np.ndarray], bad: np.ndarray) -> float:
    held = rule.covers(rows)
    hits, misses = (held & bad).sum(), (held & ~bad).sum()
    return (hits - misses) / max(hits + misses, 1)


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray, precision: float = 0.9, most: int = 16) -> list[Rule]:
    """Rules that find ``bad`` rows, in the order they apply.

    Every third row is kept for pruning. Learning ends when no bad row is left
    or the next rule would be right less often than ``precision``.
    """
    rules: list[Rule] = []
    order = np.arange(len(bad))
    while len(rules) < most:
        prune = order % 3 == 2
        grow_rows = {k: v[~prune] for k, v in rows.items()}
        if not bad[~prune].any() or not bad[prune].any():
            break
        rule = _grow(grow_rows, bad[~prune])
        held_out = {k: v[prune] for k, v in rows.items()}
        shorter = [Rule(rule.tests[:k]) for k in range(len(rule.tests), 0, -1)]
        if not shorter:
            break
        rule = max(shorter, key=lambda r: _worth(r, held_out, bad[prune]))
        covered = rule.covers(rows)
        if not covered.any() or bad[covered].mean() < precision or _worth(rule, held_out, bad[prune]) < 2 * precision - 1:
            break
        rules.append(rule)
        rows, bad, order = {k: v[~covered] for k, v in rows.items()}, bad[~covered], order[~covered]
    return rules


def fit_rules(statistics: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
              most_rows: int = LABELLED_ROWS) -> list[Rule]:
    """Learn rules for rows labelled 0 from at most ``most_rows`` labelled documents, chosen by a hash of ``key``."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col(key).isNotNull())
              .select(F.col(key), F.col(label).alias("_label"))
              .orderBy(F.xxhash64(F.lit("rules"), F.col(key)), key, "_label").limit(most_rows))
    rows = (statistics.join(F.broadcast(chosen), key)
            .select(key, "_label", *(F.expr(v).alias(k) for k, v in FEATURES.items()))
            .toPandas().sort_values([key, "_label"]))
    return learn_rules({k: rows[k].to_numpy(float) for k in FEATURES}, rows["_label"].to_numpy() == 0) if len(rows) else []


def verdict(rules: list[Rule]) -> Column:
    """False for texts that a rule covers, tested in order; true otherwise."""
    decision = F
    for rule in rules:
        decision = decision.when(rule.condition(), F.lit(False))
    return decision.otherwise(F.lit(True)) if rules else F.lit(True)


def apply_rules(statistics: DataFrame, rules: list[Rule], least_words: int = 50, repeat_percent: int = 50) -> DataFrame:
    """Add ``base_failed`` (too short or mostly repeated words) and ``kept``."""
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > repeat_percent * F.col("n_words"))
    return statistics.withColumn("base_failed", failed).withColumn("kept", ~failed & verdict(rules))
