"""Language identification, quality classifier and quality rules."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gradeline.llm import jobs, language, quality, rules

from ..conftest import data_dir

ODD_TEXTS = [None, "", "   ", "12 !!", "a", "ß\n\n\tß", "x" * 30_000, "no no no no", "no no no no"]


def _brute_bits(history: str, nxt: str, texts: str) -> float:
    """Code length of a letter after three others, straight from the definition."""
    bits = 0.0
    for order in range(3, -1, -1):
        context = history[len(history) - order:]
        after = Counter(texts[i] for i in range(3, len(texts)) if texts[i - order:i] == context)
        if not after:
            continue
        weight = sum(after.values()) + len(after)
        if nxt in after:
            return bits + math.log2(weight / after[nxt])
        bits += math.log2(weight / len(after))
    return bits + 8


def test_code_lengths_follow_the_definition():
    text = "the cat and the other hat"
    trees = language.train({"xx": pa.array([text]), "yy": pa.array(["zzz"])})
    for run in ("the ", " hat", "qhat", "thez", "zzzz", "anhe", "o th"):
        code = np.array([int.from_bytes(run.encode(), "big")], dtype=np.uint32)
        assert abs(trees.code_lengths(code)[0, 0] - _brute_bits(run[:3], run[3], "   " + text)) < 1e-9


def test_languages_of_held_out_documents(spark):
    rows = jobs.document_languages(spark, data_dir("sf0.01"))
    truth = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "lang")
    right = rows.join(truth, "doc_id").where("held_out and lang is not null").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_languages_without_labels_are_unknown(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    for known in (docs, docs.limit(0)):
        found = language.predict_language(docs, language.fit_languages(known)).collect()
        assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * 2


def test_language_of_odd_texts(spark):
    trees = language.train({"en": pa.array(["the cat sat on the mat"]), "de": pa.array(["die katze saß auf der matte"])})
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, score string")
    rows = {r.doc_id: r for r in language.predict_language(docs, trees).collect()}
    assert len(rows) == len(ODD_TEXTS)
    assert [rows[i].lang_pred for i in range(4)] == ["und"] * 4
    assert rows[5].lang_pred == "de" and rows[7].lang_pred == rows[8].lang_pred
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert language.predict_language(docs.limit(0), trees).count() == 0


def test_quality_of_held_out_documents(spark):
    rows = jobs.document_quality(spark, data_dir("sf0.1"))
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet").where("quality is not null")
    found = {(r.quality, r.predicted): r["count"] for r in
             rows.where("held_out").join(labels, "doc_id").groupBy("quality", "predicted").count().collect()}
    assert found[1, 1] > 0.97 * (found[1, 1] + found.get((1, 0), 0))
    assert found[0, 0] > 0.9 * (found[0, 0] + found.get((0, 1), 0))


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    labels = spark.createDataFrame([(4, 1), (7, 0), (8, 0), (9, 1), (1, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scores = [r[0] for r in docs.orderBy("doc_id").select(quality.quality_score(spark, model)).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] and scores[7] == scores[8]
    assert quality.fit_quality(docs, labels.limit(0)).score(pa.array([b"x"]))[0] == 0.5


def _brute_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_text_statistics_match_brute_force(spark):
    texts = [*ODD_TEXTS, "a b c\na b c\n \n \nd|é é", "a b a b a b", "one two three #*", "\na\n\na\r\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = docs.select("doc_id", rules.text_statistics().alias("s")).select("doc_id", "s.*").collect()
    for r in rows:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == _brute_statistics(texts[r.doc_id]), texts[r.doc_id]


def test_rules_are_learned_in_order_and_applied_alike():
    rng = np.random.default_rng(3)
    rows = {name: rng.random(3000) for name in rules.FEATURES}
    bad = (rows["upper_share"] > 0.8) | (rows["symbol_share"] > 0.9)
    learned = rules.learn_rules(rows, bad)
    found = np.any([r.covers(rows) for r in learned], axis=0)
    assert (found == bad).mean() > 0.97
    assert rules.learn_rules(rows, np.zeros(3000, bool)) == []


def test_rules_keep_good_documents(spark):
    rows = jobs.document_rules(spark, data_dir("sf0.1"))
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    kept = {r.quality: r.kept for r in rows.where("not base_failed").join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.97 and kept[0] < 0.1
    assert rows.where("base_failed and kept").isEmpty()
