"""Near duplicates by MinHash against comparing every pair of sets. All texts are made up for the tests."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from rollcall.llm.minhash_dedup import document_minhash_groups, near_duplicates, signatures

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_pairs(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    return frozenset(zip(words, words[1:], strict=False)) or frozenset([tuple(words)] if words else [])


def brute_force(texts: list[tuple]) -> list[tuple]:
    """(id, size, component, kept) by comparing all pairs of texts."""
    sets = [(i, word_pairs(t)) for i, t in texts]
    root = {i: i for i, _ in sets if i is not None}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    linkable = sorted({(i, s) for i, s in sets if i is not None and s}, key=lambda x: (x[0], len(x[1])))
    for n, (i, a) in enumerate(linkable):
        for j, b in linkable[:n]:
            if 4 * len(a) <= 5 * len(b) and 4 * len(b) <= 5 * len(a) and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    out = [(i, len(s), top(i) if i is not None and s else i) for i, s in sets]
    return sorted([(i, n, c, i == c) for i, n, c in out], key=repr)


def found(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def variants(rng: np.random.Generator, words: list[str], first_id: int, number: int, changes: int) -> list[tuple]:
    """Near copies of a text with some words replaced."""
    out = []
    for i in range(number):
        copy = list(words)
        for at in rng.integers(0, len(copy), changes):
            copy[at] = f"new{rng.integers(1000)}"
        out.append((first_id + i, " ".join(copy)))
    return out


def test_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    texts = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (6, "one two"), (7, "One  TWO"), (8, "two one"), (None, "one two")]
    texts += [(9, "word " * 5000), (10, "word word"), (6, "one two"), (11, "é É"), (12, "é é")]
    for start, changes in ((100, 2), (200, 9), (300, 12)):
        texts += variants(rng, [f"w{start}_{i % 90}" for i in range(150)], start, 60, changes)
    schema = "doc_id long, text string, id int, size int, digest int, a int, b int"
    docs = spark.createDataFrame([(*t, 1, 2, 3, 4, 5) for t in texts], schema).repartition(3)
    assert found(near_duplicates(docs)) == brute_force(texts)
    assert found(near_duplicates(docs.limit(0))) == []


def test_signatures_estimate_the_similarity():
    rng = np.random.default_rng(6)
    pool = rng.integers(0, 1 << 63, 1400).astype(np.uint64)
    for shared in (200, 700, 1100):
        rest = (1400 - shared) // 2
        a, b = np.sort(pool[: shared + rest]), np.sort(np.concatenate([pool[:shared], pool[shared + rest :]]))
        x, y = signatures([a, b], 2000)
        assert abs(np.mean(x == y) - shared / 1400) < 0.05


def test_whole_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert found(document_minhash_groups(spark, folder)) == brute_force([tuple(t) for t in texts])
