"""Embedding whitening, spelling variants and byte-pair encoding against plain versions of each."""

from __future__ import annotations

import itertools
import os
import random
from fractions import Fraction

import numpy as np
import pytest
from gradeline.llm import byte_pairs, spelling, whitening
from pyspark.sql import functions as F

EMBEDDINGS = "vec_id long, embedding array<double>, label string, deviation int"


def _vectors(count: int, size: int) -> list[list[float]]:
    rng = random.Random(5)
    return [[rng.gauss(k, 1 + k) for k in range(size)] for _ in range(count)]


def test_covariance_equals_fractions(spark):
    vectors = _vectors(40, 5)
    vectors[3][2] = 2e5  # too large for doubles to add up its squares
    rows = [(k, v, None, 1) for k, v in enumerate(vectors)]
    odd = [(90, None, "a", 1), (91, [1.0, None, 1.0, 1.0, 1.0], "a", 1), (92, [float("nan")] * 5, "a", 1),
           (93, [float("inf")] * 5, None, None), (94, [1.0], "a", 1), (95, [], "a", 1), (3, vectors[3], "again", 1)]
    df = spark.createDataFrame(rows + odd, EMBEDDINGS).repartition(3)
    model = whitening.fit_whitening(df)
    grid = [[int(np.floor(c * 64)) + 1_000_000 for c in v] for v in [*vectors, vectors[3]]]
    n = len(grid)
    mean = [Fraction(sum(v[k] for v in grid), n) for k in range(5)]
    exact = np.array([[float(sum((v[i] - mean[i]) * (v[j] - mean[j]) for v in grid) / n) for j in range(5)] for i in range(5)])
    assert model.n == n
    assert np.allclose(model.axes @ np.diag(model.variances) @ model.axes.T, exact, rtol=1e-6)
    assert np.isclose(model.explained.sum(), 1)
    got = whitening.whiten(df, model).collect()
    assert sorted(r.vec_id for r in got) == sorted([*range(40), 3])
    for r in got:
        row = grid[r.vec_id]
        assert int(r.deviation) == sum((n * x - sum(v[k] for v in grid)) ** 2 for k, x in enumerate(row))
    white = np.array([r.whitened for r in got])
    assert np.allclose(np.cov(white.T, bias=True), np.eye(5), atol=1e-6)
    assert whitening.identity_error(df, model) < 1e-6


def test_whitening_leaves_out_directions_without_variance(spark):
    flat = spark.createDataFrame([(k, [float(k), 2.0 * k, 7.0]) for k in range(9)], "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(flat)
    assert len(model.variances) == 1 and whitening.identity_error(flat, model) < 1e-9
    same = whitening.fit_whitening(flat.where("vec_id = 4"))
    assert [r.whitened for r in whitening.whiten(flat.where("vec_id = 4"), same).collect()] == [[]]
    none = flat.where("vec_id is null")
    assert whitening.fit_whitening(none) is None and whitening.whiten(none, None).count() == 0


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _brute_variants(counts: dict[str, int]) -> dict[str, tuple]:
    near = {a: [b for b in counts if a != b and _one_edit(a, b)] for a in counts}
    form = {}
    for a in counts:
        best = min(near[a], key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best and counts[best] >= 10 * counts[a] else None
    result = {}
    for a in counts:
        root = a
        while form[root]:
            root = form[root]
        result[a] = (form[a], root, counts[a], len(near[a]), form[a] and counts[form[a]])
    return result


@pytest.mark.parametrize(("crowded", "leaf"), [(200_000, 48), (20, 4)])
def test_variants_equal_brute_force(spark, monkeypatch, crowded, leaf):
    monkeypatch.setattr(spelling, "CROWDED", crowded)
    monkeypatch.setattr(spelling, "TREE_WORDS", crowded // 4)
    monkeypatch.setattr(spelling, "LEAF", leaf)
    rng = random.Random(2)
    words = {"".join(rng.choice(("ab", "ba", "é", "a", "zz", "ÿ")) for _ in range(rng.randrange(4, 8))) for _ in range(900)}
    words = {w for w in words if len(w) >= 7} | {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "xyzxyzxyz", "xyzxyzxy"}
    counts = {w: rng.choice((2, 2, 3, 25, 40, 300, 5000)) for w in sorted(words)}
    df = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(5)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(df).collect()}
    assert got == _brute_variants(counts)


def test_letter_codes_differ_by_two_bits_at_most():
    for a, b in itertools.product(["aabbc", "éaabb", "zzzzz", "abcab"], repeat=2):
        rows = np.array([(a + "xxxxx").encode("latin-1"), (b + "xxxxx").encode("latin-1")]).view(np.uint8).reshape(2, -1)
        codes = spelling.letter_code(rows, 5)
        apart = sum(abs(a.count(c) - b.count(c)) for c in set(a + b))
        assert np.bitwise_count(codes[0] ^ codes[1]) <= apart


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "Éclairs ÉCLAIRS×two sixsix sevenss 7seven77seventy"), (2, None), (None, "sevenss"), (3, "")],
                                 "doc_id long, text string").withColumn("n", F.lit("clash")).withColumn("word", F.lit("clash"))
    got = spelling.count_words(spelling.latin_words(docs)).collect()
    assert [(r.word, r.n) for r in got] == [("sevenss", 2)]
    assert spelling.group_variants(spelling.count_words(spelling.latin_words(docs.where("false")))).count() == 0


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_tokens_equal_the_library(spark, vocabulary_file):
    from tokenizers import Tokenizer

    rng = random.Random(7)
    letters = [*map(chr, range(32, 127)), *"  \n\t\r\x00\x85é日本語ß’😀‍1²", "\U00033000", "՘", "'ll", "<|endoftext|>", "the "]
    texts = ["", " ", "a", "aaaaaaaaa", "<|endoftext|>", " x <|endoftext|><|endoftext|>  y", "ab" * 5000, None,
             *("".join(rng.choices(letters, k=80)) for _ in range(400))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    words = byte_pairs.read_vocabulary(vocabulary_file)
    ids = docs.select("doc_id", byte_pairs.encode(spark, F.col("text"), words).alias("ids"))
    got = ids.select("*", byte_pairs.decode(spark, F.col("ids"), words).alias("decoded")).collect()
    library = Tokenizer.from_file(vocabulary_file)
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode(text, add_special_tokens=False).ids, text
        assert r.decoded == text
    assert docs.where("false").select(byte_pairs.encode(spark, F.col("text"), words)).count() == 0


def test_decoding_odd_ids(spark, vocabulary_file):
    words = byte_pairs.read_vocabulary(vocabulary_file)
    broken = int(words.byte_ids[0xC3])
    rows = spark.createDataFrame([(1, None), (2, []), (3, [None, -1, 10 ** 9]), (4, [broken])], "k int, ids array<int>")
    got = {r.k: r.text for r in rows.select("k", byte_pairs.decode(spark, F.col("ids"), words).alias("text")).collect()}
    assert got == {1: None, 2: "", 3: "", 4: "\N{REPLACEMENT CHARACTER}"}
