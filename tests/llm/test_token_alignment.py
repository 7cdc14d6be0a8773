"""Token alignment against the tokenizers' own output, pair by pair. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from rollcall.llm import token_alignment
from rollcall.llm.token_alignment import align_tokens, common_ends, document_alignment, gallop, tokenizer_file, with_support


@pytest.fixture(scope="module")
def models():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def brute_force(texts: list, a_file: bytes, b_file: bytes) -> list[tuple]:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) by going through all tokens one by one."""
    a_model = Tokenizer.from_buffer(a_file)
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_proto=b_file)
    signs = [b for b in range(256) if 33 <= b < 127 or 161 <= b < 173 or b >= 174]
    byte_of = {chr(b): b for b in signs} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in signs)}
    rows, documents = [], Counter()
    for i, text in texts:
        whole = f" {text or ''}".encode()
        encoded = a_model.encode(f" {text or ''}", add_special_tokens=False)
        a = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens, strict=True)]
        b = [
            (i, bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode())
            for i in b_model.encode(text or "")
        ]
        if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
            rows.append((i, [], 0, 0))
            continue
        groups, left, right, at = [], [], [], [0, 0]
        a_rest, b_rest = iter(a), iter(b)
        while True:
            if at[0] <= at[1]:
                token, content = next(a_rest)
                left.append(token)
                at[0] += len(content)
            else:
                token, content = next(b_rest)
                right.append(token)
                at[1] += len(content)
            if at[0] == at[1]:
                groups.append((left, right))
                left, right = [], []
            if at == [len(whole)] * 2:
                break
        rows.append((i, groups, len(a), len(b)))
        documents.update({(x, y) for left, right in groups for x in left for y in right})
    most = Counter()
    for (x, _), n in documents.items():
        most[x] = max(most[x], n)
    out = []
    for i, groups, n_a, n_b in rows:
        links = [(x, y) for left, right in groups for x in left for y in right]
        spelt = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        best = sum(documents[link] == most[link[0]] for link in links)
        out.append((i, n_a, n_b, len(groups), len(links), best, sum(documents[link] for link in links), spelt))
    return sorted(out, key=repr)


def found(df: DataFrame) -> list[tuple]:
    columns = ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    return sorted(map(tuple, df.select(columns).collect()), key=repr)


TEXTS = [
    (1, "The quick brown fox"), (2, "the quick  brown\n\nfox "), (3, None), (4, ""), (5, " "), (6, "a▁b"), (7, "日本語 ﬁ Ünïcode 🦊🦊"),
    (8, "<|endoftext|> <s> </s> <0x41> <unk>"), (9, "x\x00y\tz"), (10, " " * 300 + "end" + "-" * 500), (11, "word " * 2000),
    (1, "The quick brown fox"), (None, "it's 1234567 o'clock"), (12, "naïve" * 300), (13, "ㅎㅎㅎ" * 50 + "ไทย"), (14, "antidisestablishmentarianism"),
]


@pytest.mark.parametrize("common_pairs", [1 << 20, 40, 0])
def test_equals_brute_force(spark, models, monkeypatch, common_pairs):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common_pairs)
    schema = "doc_id long, text string, id int, row int, pairs int"
    docs = spark.createDataFrame([(*t, 1, 2, 3) for t in TEXTS], schema).repartition(3)
    assert found(with_support(align_tokens(docs, *models))) == brute_force(TEXTS, *models)
    assert found(with_support(align_tokens(docs.limit(0), *models))) == []


def test_galloping_finds_every_place():
    rng = np.random.default_rng(3)
    for n, m in [(1, 1), (9, 400), (300, 310), (65, 5000)]:
        a, b = (np.unique(np.append(rng.integers(1, 9000, k), 9000)) for k in (n, m))
        assert gallop(a, b).tolist() == np.searchsorted(b, a).tolist()
        for x, y in ((a, b), (b, a)):
            both = np.intersect1d(x, y)
            at_x, at_y = common_ends(x, y)
            assert x[at_x - 1].tolist() == y[at_y - 1].tolist() == both.tolist()


def test_whole_table(spark, models, data_root):
    folder = f"{data_root}/sf0.001"
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    expected = [(*r[:-1], hashlib.sha256(r[-1].encode()).hexdigest() if r[-1] else "") for r in brute_force(texts, *models)]
    assert sorted(map(tuple, document_alignment(spark, folder).collect()), key=repr) == sorted(expected, key=repr)
