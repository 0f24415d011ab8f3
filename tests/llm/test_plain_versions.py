"""Operators compared with short plain versions on small texts, odd ones included."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from closekit.llm import importance, joins, repeats, search

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def documents():
    rnd = random.Random(3)
    vocabulary = ["The", "store", "Ärger", "sold", "3", "漢字", "tea", "TEA", "x1", "a", "İ"]
    texts = [" ".join(rnd.choices(vocabulary, k=rnd.randint(0, 60))) for _ in range(300)]
    return list(enumerate([*texts, None, "", "... !", texts[0], "tea " * 3000]))


TARGET = [(1, "Tea sold at the store. The TEA!"), (2, "漢字 x1 unseen"), (3, None), (4, ""), (4, "tea tea")]


def frames(spark, documents):
    return (spark.createDataFrame(documents, "doc_id bigint, text string").repartition(5),
            spark.createDataFrame(TARGET, "item_id bigint, text string"))


def plain_draw(documents, longest, buckets):
    def features(text):
        w = words(text)
        return [crc32(" ".join(w[i:i + k]).encode()) % buckets for k in range(1, longest + 1) for i in range(len(w) - k + 1)]

    s, t = Counter(b for _, x in documents for b in features(x)), Counter(b for _, x in TARGET for b in features(x))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = {}
    for i, text in documents:
        own = [gain(b) for b in features(text)]
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(own) // len(own) if own else 0
        rows[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i, text in documents if len(words(text)) >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[:len(able) * 10 // 100], 1):
        rows[i][3] = rank
    return rows


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 50)])
def test_drawn_documents(spark, documents, longest, buckets):
    found = importance.draw_like_target(*frames(spark, documents), longest=longest, buckets=buckets).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == plain_draw(documents, longest, buckets)


def plain_search(documents, results):
    counted = [(i, Counter(words(text))) for i, text in documents]
    n_documents, n_words = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    found = []
    for item, text in TARGET:
        scored = []
        for i, c in counted:
            length = 10 + 90 * c.total() * n_documents // n_words
            score = sum(math.floor(1000 * math.log((2 * n_documents + 2) / (2 * sum(w in d for _, d in counted) + 1)))
                        * (10**9 * c[w] // (1000 * c[w] + 8 * length)) for w in dict.fromkeys(words(text)) if w in c)
            scored += [(-score, i)] if score else []
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:results], 1)]
    return sorted(found)


@pytest.mark.parametrize("results, block_bytes", [(10, 2_000_000), (3, 600)])
def test_ranked_search(spark, documents, results, block_bytes):
    found = search.search_documents(*frames(spark, documents), results=results, block_bytes=block_bytes).collect()
    assert sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in found) == plain_search(documents, results)


def test_colliding_words_only_raise_bounds(spark, documents, monkeypatch):
    monkeypatch.setattr(search, "COORDINATES", 2)
    queries = search.Queries([(i, (t or "").encode()) for i, t in TARGET])
    counted = [search.letter_words((t or "").encode()) for _, t in documents]
    holding = Counter(queries.numbers[w] for c in counted for w in set(c) if w in queries.numbers)
    queries.weigh(sum(map(bool, counted)), sum(map(len, counted)), holding)
    best = search.Best(queries, 10)
    for at in range(0, len(documents), 7):
        best.add([i for i, _ in documents[at:at + 7]], [queries.impacts(c) for c in counted[at:at + 7]])
    found = [(item, rank, i, -score) for (item, _), own in zip(TARGET, best.found) for rank, (score, _, i) in enumerate(own, 1)]
    assert sorted(found) == plain_search(documents, 10)


def plain_repeats(texts, length):
    """The repeated byte ranges of each text, as start, end, ..."""
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    found = []
    for t in texts:
        covered = bytearray(len(t) + 1)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                covered[i:i + length] = b"\x01" * length
        found.append([i for i in range(len(t) + 1) if covered[i] != (covered[i - 1] if i else 0)])
    return found


@pytest.mark.parametrize("length, letters, sent_bytes", [(16, "ab", 10**9), (40, "aé漢b", 10**9), (24, "abcd", 0)])
def test_repeated_passages(spark, length, letters, sent_bytes, monkeypatch):
    # With nothing small enough to be sent to all tasks, every join takes the way of large data.
    monkeypatch.setattr(joins.join_facts, "__defaults__", (*joins.join_facts.__defaults__[:2], sent_bytes, 20))
    rnd = random.Random(length)
    some = lambda most: "".join(rnd.choices(letters, k=rnd.randint(1, most)))
    shared = [some(4 * length) for _ in range(10)]
    texts = ["".join(rnd.choice(shared) if rnd.random() < 0.6 else some(50) for _ in range(rnd.randint(0, 7))) for _ in range(80)]
    texts += [None, "", "a" * 300, "ab" * 150, *[texts[3] + "ab" * 20] * 9]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    found = {r.row.doc_id: r.spans for r in repeats.find_repeats(rows, length=length).collect()}
    assert [found[i] for i in range(len(texts))] == plain_repeats(texts, length)


def test_runs_over_chunk_borders_are_whole(monkeypatch):
    text = random.Random(1).randbytes(5000)
    starts = lambda: [start + i for _, start, places, _ in repeats.anchored_runs(text, 40) for i in range(places)]
    assert starts() == list(range(len(text) - 39))
    monkeypatch.setattr(repeats, "CHUNK_PLACES", 64)
    assert starts() == list(range(len(text) - 39))


def test_facts_of_hot_and_other_keys(spark, scratch):
    rows = spark.range(1000).select(F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id")).alias("k"), "id")
    facts = rows.groupBy("k").agg(F.count("*").alias("n")).where("k % 2 = 0")
    for how, count in (("left", 1000), ("inner", rows.where("k % 2 = 0").count())):
        joined = joins.join_facts(rows, facts, "k", how, sent_bytes=0, hot_share=10)
        assert joined.count() == count and joined.where("k % 2 = 0 and n is null").isEmpty()
