"""Ranked search against a plain scan of all documents. All texts are made up for the tests."""

from __future__ import annotations

import math
import re

import numpy as np
from pyspark.sql import DataFrame

from rollcall.llm import lexical_search
from rollcall.llm.lexical_search import benchmark_documents, best_documents, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs: list, items: list, k: int = 10) -> list[tuple]:
    """(item, rank, id, score) by scoring every document for every item."""
    terms = [(i, TERM.findall((t or "").translate(UPPER))) for i, t in docs]
    documents, total = sum(bool(t) for _, t in terms), sum(len(t) for _, t in terms)
    counts = [(i, len(t), {w: t.count(w) for w in set(t)}) for i, t in terms]
    asked: dict = {}
    for item, text in items:
        asked.setdefault(item, set()).update(TERM.findall((text or "").translate(UPPER)))
    out = []
    for item, wanted in asked.items():
        weight = {}
        for w in wanted:
            df = sum(w in c for _, _, c in counts)
            weight[w] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
        scored = []
        for i, n, c in counts:
            m = 10 + 90 * n * documents // max(1, total)
            score = sum(weight[w] * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in wanted if w in c)
            if score > 0:
                scored.append((-score, i is not None, i or 0, i))
        out += [(item, r, i, -s) for r, (s, _, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


def found(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


DOCS = [
    (1, "The cat sat on the mat"), (2, "the CAT, the cat!"), (3, None), (4, ""), (5, " .,;"), (6, "Ünïcode ünïcode 42"),
    (7, "dog " * 3000 + "cat"), (2, "the CAT, the cat!"), (8, "a_b-c\x00cat"), (None, "a lone dog"),
    *[(i, "same text twenty times over") for i in range(20, 40)],
    *[(i, " ".join(f"w{(i * j) % 17}" for j in range(1, i % 9 + 2))) for i in range(40, 140)],
]
ITEMS = [
    (1, "Cat on a mat"), (2, "ÜNÏCODE ünïcode"), (3, None), (4, "!!"), (5, "twenty text cat"), (5, "same"), (6, "w1 w2 w3 w4 w5 w16"),
    (7, "nothing known here"), (8, "dog"),
]
SCHEMA = "doc_id long, text string, item long, score int, rank int, length int"


def test_equals_brute_force(spark, monkeypatch):
    docs = spark.createDataFrame([(*d, 1, 2, 3, 4) for d in DOCS], SCHEMA).repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id int, text string")
    expected = brute_force(DOCS, ITEMS)
    assert found(ranked_search(docs, items)) == expected
    assert found(ranked_search(docs, items, k=3)) == brute_force(DOCS, ITEMS, 3)
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", 5)
    assert found(ranked_search(docs, items)) == expected
    assert found(ranked_search(docs.limit(0), items)) == found(ranked_search(docs, items.limit(0))) == []


def test_small_arrow_batches_give_the_same(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "7")
    try:
        docs, items = spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id int, text string")
        assert found(ranked_search(docs, items)) == brute_force(DOCS, ITEMS)
    finally:
        spark.conf.set(name, before)


def test_limited_accumulators_lose_nothing():
    rng = np.random.default_rng(1)
    for _ in range(200):
        held = [np.flatnonzero(rng.random(60) < p) for p in rng.random(6) ** 3]
        starts = np.cumsum([0, *map(len, held)])
        gains = rng.integers(1, 5, starts[-1]) * np.repeat(rng.integers(1, 50, 6), np.diff(starts))
        totals = np.zeros(60, np.int64)
        docs = np.concatenate(held)
        np.add.at(totals, docs, gains)
        last = max(1, np.sort(totals)[-5])
        got, scores = best_documents(np.arange(6), starts, docs, gains, np.zeros(60, np.int64), 1, 5)
        assert got.tolist() == np.flatnonzero(totals >= last).tolist()
        assert scores.tolist() == totals[got].tolist()


def test_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    expected = brute_force(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert found(benchmark_documents(spark, folder)) == expected
