"""The near-duplicate join against comparing every pair of texts. All texts are made up for the tests."""

from __future__ import annotations

import re

import numpy as np

from rollcall.llm import pair_check
from rollcall.llm.ngram_join import document_near_duplicates, near_duplicates

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_grams(text: str | None, n: int = 5) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    return frozenset(zip(*[words[k:] for k in range(n)], strict=False)) or frozenset([tuple(words)] if words else [])


def brute_force(texts: list[tuple]) -> list[tuple]:
    """(id, size, component) by comparing all pairs of texts."""
    sets = [(i, word_grams(t)) for i, t in texts]
    root = {i: i for i, _ in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 4 * len(a) <= 5 * len(b) and 4 * len(b) <= 5 * len(a) and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return sorted((i, len(s), top(i)) for i, s in sets)


def test_groups_of_near_copies(spark):
    rng = np.random.default_rng(12)
    texts = [(1, None), (2, "one"), (3, "ONE"), (4, "a b c d e f"), (5, "a b c d e  F"), (6, " ")]
    for start, changes in ((100, 1), (200, 3), (300, 5)):
        for i in range(60):
            words = [f"w{start}_{n}" for n in range(160)]
            for at in rng.integers(0, 160, changes):
                words[at] = f"new{rng.integers(1000)}"
            texts.append((start + i, " ".join(words)))
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, near_duplicates(docs).collect())) == brute_force(texts)


def test_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert sorted(map(tuple, document_near_duplicates(spark, folder).collect())) == brute_force([tuple(t) for t in texts])


def test_joined_ids_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(pair_check, "BROADCAST_IDS", 1)
    texts = [(i, " ".join(f"w{n}" for n in range(i % 7, 90))) for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(docs).collect())) == brute_force(texts)
