"""Text quality from the votes of labelled neighbours in a latent space.

A text is described by the shapes of its words (letters, capitals, digits and
the signs between them) and by how often a word repeats the one before. TF-IDF
vectors of these are reduced to a latent-semantic space, in which every document
is compared with all labelled examples at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.labelled import fold, labelled_examples
from rollcall.llm.tables import read_table
from rollcall.llm.words import slices, split_words

EXAMPLES = 4_000
SHAPES = 1_000
DIMENSIONS = 48
NEIGHBOURS = 24
ROWS_AT_ONCE = 1_000
REPEATED = "=repeated"


def _shapes(words: pa.Array) -> pa.Array:
    """Words with runs of capitals as ``A``, other letters as ``a``, digits as ``9``, and runs of signs shortened."""
    for pattern, mark in ((r"\p{Lu}{2,}", "A"), (r"\p{Lu}?[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\d+", "9"), (r"([^\pL\d])[^\pL\d]*", r"\1")):
        words = pc.replace_substring_regex(words, pattern, mark)
    return pc.utf8_slice_codeunits(words, 0, 8)


def _word_shapes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For every word and every repeat: the row, the code of its shape, and all shapes."""
    bounds, codes, distinct = split_words(texts)
    shapes = _shapes(distinct).dictionary_encode()
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    again = np.flatnonzero((codes[1:] == codes[:-1]) & (rows[1:] == rows[:-1]))
    found = np.concatenate([shapes.indices.to_numpy()[codes], np.full(len(again), len(shapes.dictionary))])
    return np.concatenate([rows, rows[again]]), found, pa.concat_arrays([shapes.dictionary, pa.array([REPEATED])])


def _example_shapes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows, codes, shapes = _word_shapes(batch["text"])
        pairs, counts = np.unique(rows * len(shapes) + codes, return_counts=True)
        row, code = np.divmod(pairs, len(shapes))
        ends = np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32)
        yield pa.record_batch(
            {
                "label": batch["label"],
                "shapes": pa.ListArray.from_arrays(ends, shapes.take(pa.array(code))),
                "times": pa.ListArray.from_arrays(ends, pa.array(counts)),
            }
        )


class QualityModel(NamedTuple):
    """The latent space and the labelled examples in it."""

    shapes: pa.Array
    idf: np.ndarray
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space for rows of shape counts; zero where nothing is known."""
        weights = np.sqrt(counts) * self.idf
        return _unit(_unit(weights) @ self.axes)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The mean label of the nearest examples, weighted by the cosine."""
        cosines = self.vectors(counts) @ self.examples.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weights = np.take_along_axis(cosines, near, 1).clip(0) ** 8
        total = weights.sum(1)
        voted = (weights * self.labels[near]).sum(1)
        return np.where(total > 0, voted / np.where(total > 0, total, 1), self.labels.mean())


def _unit(rows: np.ndarray) -> np.ndarray:
    lengths = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(lengths > 0, lengths, 1)


def fit_quality(examples: DataFrame) -> QualityModel:
    """Learn from examples (id, text, label), whose number the caller bounds."""
    rows = (
        examples.select("text", "label", "id")
        .mapInArrow(_example_shapes, "label int, shapes array<string>, times array<long>")
        .toPandas()
    )
    if rows.empty:
        raise ValueError("there are no labelled examples to learn from")
    spread = Counter(s for shapes in rows["shapes"] for s in shapes)
    names = sorted(sorted(spread, key=lambda s: (-spread[s], s))[:SHAPES]) or [REPEATED]
    place = {s: i for i, s in enumerate(names)}
    counts = np.zeros((len(rows), len(names)))
    for i, (shapes, times) in enumerate(zip(rows["shapes"], rows["times"], strict=True)):
        for s, n in zip(shapes, times, strict=True):
            if s in place:
                counts[i, place[s]] = n
    idf = np.log1p(len(rows) / np.array([spread[s] or 1 for s in names]))
    weights = _unit(np.sqrt(counts) * idf)
    axes = np.linalg.eigh(weights.T @ weights)[1][:, ::-1][:, :DIMENSIONS]
    model = QualityModel(pa.array(names), idf, axes, np.empty(0), rows["label"].to_numpy(float))
    return model._replace(examples=model.vectors(counts))


def _score(model: QualityModel, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    width = len(model.shapes) + 1
    for whole in slices(batches):
        for start in range(0, len(whole), ROWS_AT_ONCE):
            batch = whole.slice(start, ROWS_AT_ONCE)
            rows, codes, shapes = _word_shapes(batch["text"])
            known = pc.fill_null(pc.index_in(shapes, model.shapes), width - 1).to_numpy(zero_copy_only=False)
            counts = np.bincount(rows * width + known[codes], minlength=len(batch) * width).reshape(len(batch), width)
            yield pa.record_batch({"id": batch["id"], "score": pa.array(model.scores(counts[:, :-1]))})


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row; ``score`` (0 to 1) estimates how likely the quality is good.

    A text without words, such as a null or empty one, has no neighbours and gets
    the share of good examples. Repeated rows are all scored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(partial(_score, model), f"id {id_type}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learnt without those of the held-out fold."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(fold(F.col("doc_id"), 5) != 0)
    model = fit_quality(labelled_examples(docs, labels, "quality", EXAMPLES))
    return score_quality(docs, model).select(
        F.col("id").alias("doc_id"),
        (fold(F.col("id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
