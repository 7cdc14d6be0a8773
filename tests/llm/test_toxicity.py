"""Toxicity scores: exact cosines, single words in long texts, and tables without labels. All texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm import toxicity
from rollcall.llm.labelled import fold
from rollcall.llm.toxicity import document_index, document_toxicity, drop_toxic, fit_toxicity, score_toxicity

SCHEMA = "id long, text string, label int"
RUDE = ["snargle", "blorpish", "grumfoo"]


SYLLABLES = ["ba", "ke", "li", "mo", "nu", "pra", "ste", "vi", "zo", "ja"]


def plain_text(rng: np.random.Generator, words: int) -> list[str]:
    """Words of up to three syllables, some much more frequent than others."""
    return ["".join(SYLLABLES[int(d)] for d in str(i)) for i in (rng.random(words) ** 2 * 1000).astype(int)]


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = np.random.default_rng(8)
    rows = []
    for i in range(240):
        words = plain_text(rng, 80)
        if i % 4 == 0:
            words[5:60:12] = rng.choice(RUDE, 5)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def terms(text: str) -> Counter:
    words = [re.sub(r"[^a-z]+", "", w.lower()) for w in text.split()]
    return Counter([w for w in words if w] + [w[:5] + "*" for w in words if len(w) > 5])


def test_neighbours_have_the_greatest_cosines(spark, examples, monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 16)
    index = fit_toxicity(spark.createDataFrame(examples, SCHEMA))
    weights = dict(zip(index.terms.to_pylist(), index.term_weights, strict=True))

    def vector(text: str) -> dict:
        known = {t: math.log1p(n) * weights[t] for t, n in terms(text).items() if t in weights}
        length = math.sqrt(sum(w * w for w in known.values()))
        return {t: w / length for t, w in known.items()}

    vectors = {i: vector(text) for i, text, _ in examples}
    for i, text, _ in examples[:40]:
        own = vector(f"{text} grumfoo")
        places = {t: n for n, t in enumerate(index.terms.to_pylist())}
        found, cosines = index.nearest(np.array([places[t] for t in own]), np.array(list(own.values())))
        exact = {j: sum(w * other.get(t, 0) for t, w in own.items()) for j, other in vectors.items()}
        assert np.allclose(cosines, sorted(exact.values(), reverse=True)[: toxicity.NEIGHBOURS])
        assert np.allclose(cosines, [exact[index.ids[int(n)].as_py()] for n in found])


def test_without_labels_everything_stays(spark, examples):
    docs = spark.createDataFrame([(*r, 1, 2.0) for r in examples], "doc_id long, text string, label int, id int, score double")
    for known in ([], [(1, "fine", 0)]):
        index = fit_toxicity(spark.createDataFrame(known, SCHEMA))
        kept = drop_toxic(docs, index)
        assert (kept.columns, kept.count()) == (docs.columns, len(examples))


def test_documents_are_scored_by_others_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    learnt_from = spark.createDataFrame([(i,) for i in document_index(spark, folder).ids.to_pylist()], "id long")
    assert learnt_from.where(fold(F.col("id"), 4) == 2).isEmpty()
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    held_out = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    caught, flagged = ([r.predicted for r in held_out if r.toxic == label] for label in (1, 0))
    assert np.mean(caught) > 0.85
    assert np.mean(flagged) < 0.01


def test_one_word_seldom_makes_a_clean_text_toxic(spark, data_root):
    """A rude word at the end of clean documents changes few predictions, although toxic ones often have it."""
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 0").where(fold(F.col("doc_id"), 4) == 2)
    clean = spark.read.parquet(f"{folder}/documents.parquet").join(labels, "doc_id").where("length(text) > 1000").select("doc_id", "text")
    with_word = clean.withColumn("text", F.concat("text", F.lit(" idiot")))
    scores = [r.score for r in score_toxicity(with_word, document_index(spark, folder)).collect()]
    assert len(scores) > 300
    assert np.mean(np.array(scores) >= toxicity.TOXIC) < 0.15
