"""Near duplicates, repeated passages and benchmark leaks against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from gradeline.llm import leaks, near_duplicates, passages
from gradeline.llm.components import components
from gradeline.llm.text import raw_text


def _text(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


def _changed(words: list[str], *places: int) -> str:
    return " ".join("changed" if i in places else w for i, w in enumerate(words))


def test_draws_agree_as_often_as_weighted_texts_are_similar():
    rng = np.random.default_rng(5)
    agreed, similar = [], []
    for _ in range(60):
        common, left, right = (rng.integers(1, 2**63, n, dtype=np.uint64) for n in (120, 20, 20))
        texts = []
        for own in (left, right):
            found = np.unique(np.concatenate([common, own]))
            texts.append((found, (1 + (found % np.uint64(3))).astype(np.float32)))
        agreed.append((near_duplicates.draws(*texts[0]) == near_duplicates.draws(*texts[1])).mean())
        similar.append(near_duplicates.similarity(*texts))
    assert abs(np.mean(agreed) - np.mean(similar)) < 0.03


def test_classes_of_copies_and_odd_texts(spark):
    base, other = _text(1, 200), _text(2, 200)
    half = base[:100] + _text(3, 100)
    texts = [" ".join(base), _changed(base, 50), _changed(base, 150), " ".join(base), " ".join(other), " ".join(half),
             None, None, "", "", "two words", "Two words!", "?!", "x" * 50_000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, class_id int")
    found = dict(near_duplicates.near_duplicate_classes(docs).collect())
    assert [found[i] for i in range(len(texts))] == [0, 0, 0, 0, 4, 5, 6, 7, 8, 8, 10, 10, 12, 13]
    kept = near_duplicates.remove_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(found.values()))
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_common_shingles_are_counted_exactly(spark):
    header, rare = _text(20, 12), _text(21, 9)
    texts = [" ".join((header if i % 3 else []) + (rare if i < 2 else []) + _text(3000 + i, 60)) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found, factor = near_duplicates.document_frequencies(docs)
    expected = next(near_duplicates.shingles(pa.array([" ".join(header)])))[0]
    assert sorted(found) == sorted(expected)
    assert np.allclose(factor, (1 + 0.25 * np.log(1.5) / np.log(100)) / 1.25)
    shingles = np.append(expected, next(near_duplicates.shingles(pa.array([" ".join(rare)])))[0])
    weight = near_duplicates.weights(shingles, np.ones(len(shingles)), (found, factor))
    assert np.allclose(weight, np.where(np.isin(shingles, found), factor[0], 1))


def test_a_large_group_of_near_copies_is_one_class(spark):
    base = _text(4, 300)
    rows = [(i, _changed(base, (7 * i) % 300, (11 * i + 90) % 300)) for i in range(300)] + [(1000, " ".join(_text(5, 300)))]
    found = dict(near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert {found[i] for i in range(300)} == {0} and found[1000] == 1000


def test_pairs_within_a_family_of_similar_pages_are_all_found(spark):
    template, rows = _text(80, 500), []
    for pair in range(80):
        shared = _text(100 + pair, 36)
        rows += [(2 * pair + k, " ".join(template + shared + _text(1000 + 2 * pair + k, 44))) for k in range(2)]
    found = dict(near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == {i: i - i % 2 for i in range(160)}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert all(root == (0 if node < 100 else 100) for node, root in found.items()) and len(found) == 91


def _brute_leaks(text: str | None, items: list[tuple]) -> tuple:
    def words(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))

    found, hit, names = words(text), set(), set()
    for name, value in items:
        item = words(value)
        size = min(10, len(item))
        for i in range(len(item) - size + 1) if item else ():
            for j in range(len(found) - size + 1):
                if found[j:j + size] == item[i:i + size]:
                    hit |= set(range(j, j + size))
                    names.add(str(name))
    digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
    return len(found), len(hit), len(names), digest, bool(hit)


def test_leaks_match_brute_force_in_one_block_or_many(spark):
    a, b, c = _text(6, 30), _text(7, 12), _text(8, 40)
    items = [(1, " ".join(a)), (20, " ".join(b)), (3, "Short ITEM"), (4, ""), (5, None), (3, " ".join(c[:10])), (6, "!")]
    texts = [None, "", " ".join(c), " ".join(_text(9, 20) + a[5:15] + _text(10, 20)), " ".join(a[5:14]), "a short. item!",
             " ".join(a + b + a), " ".join(c[1:11]), "shortitem", ", ".join(x.upper() for x in b), " ".join(b[:11] * 3)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, leaks string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for r in leaks.leak_report(docs, bench).collect():
        assert tuple(r)[1:] == _brute_leaks(texts[r.doc_id], items), r.doc_id
    one = leaks.find_leaks(docs.drop("leaks"), bench).collect()
    many = leaks.find_leaks(docs.drop("leaks"), bench, block_words=40).collect()
    assert sorted(one, key=lambda r: r.doc_id) == sorted(many, key=lambda r: r.doc_id)
    assert leaks.remove_leaks(docs, bench).columns == docs.columns
    assert leaks.leak_report(docs, bench.limit(0)).where("contaminated").isEmpty()


def _sentences(seed: int, n: int) -> list[str]:
    words = _text(seed, 6 * n)
    return [" ".join(words[6 * i:6 * i + 6]).capitalize() + "." for i in range(n)]


def test_later_copies_of_a_passage_are_removed(spark):
    shared, own = _sentences(11, 6), [_sentences(20 + i, 4) for i in range(4)]
    texts = [" ".join(own[0] + shared), " ".join(own[1][:2] + shared + own[1][2:]), "\n".join(own[2]), None, "", "One. Two.",
             " ".join(own[3] + own[3]), " ".join(shared[:2] + _sentences(30, 2))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_removed int")
    rows = {r.doc_id: r for r in passages.remove_repeated_passages(docs.repartition(3)).collect()}
    assert rows[0].text == texts[0] and rows[0].n_removed == 0
    assert rows[1].text == " ".join(own[1]) and rows[1].n_removed == 6
    assert rows[6].text.strip() == " ".join(own[3]) and rows[6].n_removed == 4
    for i in (2, 3, 4, 5, 7):
        assert rows[i].text == texts[i] and rows[i].n_removed == 0
    assert passages.remove_repeated_passages(docs.limit(0)).count() == 0


def test_sentences_end_before_closing_marks_and_not_inside_names():
    texts = ['He said "go." Then (so it was.) She left!\' "Why?" v1.2 is out', "one\ntwo", None, "a.b c. d", "x. ... y", "end."]
    found = passages.split_sentences(*raw_text(pa.array(texts)))
    assert list(np.diff(found.items.first)) == [5, 2, 0, 2, 2, 1]
    assert list(found.n_words) == [3, 4, 2, 1, 4, 1, 1, 3, 1, 1, 1, 1]


def test_sentences_of_a_text_do_not_depend_on_its_neighbours(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices(["。", "」", "”", "！", "字", "a b", ". ", "\n", "」」"], k=rng.randrange(6))) for _ in range(400)]
    joined = passages.split_sentences(*raw_text(pa.array(texts)))
    alone = [passages.split_sentences(*raw_text(pa.array([t]))) for t in texts]
    assert list(np.diff(joined.items.first)) == [len(a.n_words) for a in alone]
    assert list(joined.items.hashes) == [h for a in alone for h in a.items.hashes]
    shared = "".join(f"共有的句子{c}在每一篇文章里都会出现一次而且写得很长很长很长很长很长很长很长很长。" for c in "甲乙丙")
    texts = [f"第一篇。{shared}", f"」只有这里才有的句子。{shared}", f"」{shared}只有那里才有的句子。"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for parts in (1, 3):
        rows = {r.doc_id: r.text for r in passages.remove_repeated_passages(docs.repartition(parts)).collect()}
        assert rows[0] == texts[0] and "只有这里才有的句子" in rows[1] and "只有那里才有的句子" in rows[2]
        assert not any(c in rows[1] + rows[2].split("只有")[1] for c in "甲乙丙")


def test_two_long_sentences_are_a_passage_and_two_short_ones_are_not(spark):
    long, short = [" ".join(_text(40 + i, 12)) + ".\"" for i in range(2)], [" ".join(_text(50 + i, 5)) + "." for i in range(2)]
    texts = [" ".join(_sentences(60 + i, 2) + part + _sentences(70 + i, 2)) for i, part in enumerate([long, long, short, short])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    assert [rows[i].n_removed for i in range(4)] == [0, 2, 0, 0]
    assert rows[1].text == " ".join(_sentences(61, 2) + _sentences(71, 2))


def test_one_long_sentence_is_a_passage_in_any_script(spark):
    footer, short = " ".join(_text(90, 30)) + ".", " ".join(_text(91, 12)) + "."
    chinese = "这个网站的所有文章都由作者本人写成。没有得到书面同意不得转载或者复制！请在使用之前仔细阅读全部条款。"
    texts = [" ".join(_sentences(200 + i, 2) + [part] + _sentences(210 + i, 2)) for i, part in enumerate([footer, footer, short, short])]
    texts += ["今天天气很好。" + chinese, "我们明天去北京。" + chinese + "再见。"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in passages.remove_repeated_passages(docs).collect()}
    assert [rows[i].n_removed for i in range(6)] == [0, 1, 0, 0, 0, 3]
    assert rows[1].text == " ".join(_sentences(201, 2) + _sentences(211, 2)) and rows[5].text == "我们明天去北京。再见。"


def test_every_word_of_a_slice_is_found():
    from gradeline.llm.text import PLAIN_WORDS, SPACED_WORDS, split_words
    texts = ["Hello wörld, a-b", None, "", " x", "x y\x00z q", "aa", "aa"]
    for classes, pattern in ((PLAIN_WORDS, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), (SPACED_WORDS, r"[^\x20\x09-\x0D]+")):
        words = split_words(*raw_text(pa.array(texts)), classes)
        assert list(np.diff(words.first)) == [len(re.findall(pattern, (t or "").lower())) for t in texts]
        assert words.hashes[-1] == words.hashes[-2]
