"""Toxicity scores from the nearest labelled examples.

Examples and texts are TF-IDF vectors over all words that several examples have.
Their beginnings count as terms too, so that inflected forms are met. Terms that
toxic examples use more often than others weigh more, but every term counts in a
vector's length: one suspicious word in a long clean text changes little.

An inverted index holds the examples. Its postings lie in blocks of examples,
each with its greatest weight: blocks are visited from the highest bound down, and
the search ends exactly when no further block can reach the nearest examples
found so far.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.labelled import fold, half_positive, labelled_examples
from rollcall.llm.tables import read_table, saved
from rollcall.llm.words import slices, split_words

EXAMPLES = 4_000
NEIGHBOURS = 16
BLOCK = 512
#: Terms in fewer examples tell nothing and are left out.
LEAST_EXAMPLES = 5
#: Words of more letters also count by their first ones.
PREFIX = 5
#: How much more a term weighs for each unit of the logarithm by which it is likelier in toxic examples.
RELEVANCE = 0.5
#: How much the prior counts among the squared cosines of the neighbours.
PRIOR_WEIGHT = 1.0
#: Texts that score less count as clean and are kept.
TOXIC = 0.3


def _forms(words: pa.Array) -> list[pa.Array]:
    """The terms of each word: its letters in lower case, and their beginning, marked by ``*``."""
    whole = pc.utf8_lower(pc.replace_substring_regex(words, r"[^\pL]+", ""))
    length = pc.utf8_length(whole)
    start = pc.binary_join_element_wise(pc.utf8_slice_codeunits(whole, 0, PREFIX), "*", "")
    return [pc.if_else(pc.greater(length, 0), whole, None), pc.if_else(pc.greater(length, PREFIX), start, None)]


def _example_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each example's terms with their numbers."""
    for batch in slices(batches):
        bounds, codes, distinct = split_words(batch["text"])
        rows = np.repeat(np.arange(len(batch)), np.diff(bounds))
        for form in _forms(distinct):
            terms = form.take(pa.array(codes)).dictionary_encode()
            known = terms.is_valid().to_numpy(zero_copy_only=False)
            pairs, counts = np.unique(
                rows[known] * (len(terms.dictionary) + 1) + terms.indices.drop_null().to_numpy(), return_counts=True
            )
            row, term = np.divmod(pairs, len(terms.dictionary) + 1)
            yield pa.record_batch(
                {
                    "id": batch["id"].take(pa.array(row)),
                    "label": batch["label"].take(pa.array(row)),
                    "term": terms.dictionary.take(pa.array(term)),
                    "times": pa.array(counts),
                }
            )


class ToxicityIndex(NamedTuple):
    """The labelled examples as a block-max inverted index.

    ``bounds[t, b]`` is the greatest weight of term t in block b; the postings
    of that pair start at ``starts[t * blocks + b]``. ``stands_for`` is the number
    of labelled texts that each example speaks for.
    """

    terms: pa.Array
    term_weights: np.ndarray
    labels: np.ndarray
    stands_for: np.ndarray
    ids: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    prior: float

    def nearest(self, terms: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples of a unit vector, and their exact cosines, highest first."""
        blocks = self.bounds.shape[1]
        most = weights @ self.bounds[terms]
        best, found = np.empty(0), np.empty(0, np.int64)
        for b in np.argsort(-most, kind="stable"):
            if most[b] <= (best[-1] if len(best) == NEIGHBOURS else 0):
                break
            cells = terms * blocks + b
            first, many = self.starts[cells], self.starts[cells + 1] - self.starts[cells]
            at = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
            cosines = np.bincount(self.examples[at] - b * BLOCK, np.repeat(weights, many) * self.weights[at])
            met = np.flatnonzero(cosines > (best[-1] if len(best) == NEIGHBOURS else 0))
            best, found = np.concatenate([best, cosines[met]]), np.concatenate([found, met + b * BLOCK])
            order = np.lexsort((found, -best))[:NEIGHBOURS]
            best, found = best[order], found[order]
        return found, best


def fit_toxicity(examples: DataFrame, share: float | None = None) -> ToxicityIndex:
    """Index the examples (id, text, label), whose number the caller bounds.

    ``share`` is the share of toxic texts where the examples come from, if they
    were chosen to hold more of them. Without any examples, every text scores 0.
    """
    examples = saved(examples, "examples")
    total, toxic = examples.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = toxic / max(1, total) if share is None else share
    clean_weight, toxic_weight = (1 - share) * total / max(1, total - toxic), share * total / max(1, toxic)
    id_type = examples.schema["id"].dataType.simpleString()
    terms = saved(examples.mapInArrow(_example_terms, f"id {id_type}, label int, term string, times long"), "terms")
    chosen = (
        terms.groupBy("term")
        .agg(F.count(F.lit(1)).alias("examples"), F.sum("label").alias("toxic"))
        .where(F.col("examples") >= LEAST_EXAMPLES)
    )
    vocabulary = chosen.orderBy("term").toArrow().combine_chunks()
    with_term, with_toxic = (vocabulary[c].to_numpy().astype(float) for c in ("examples", "toxic"))
    with_clean = with_term - with_toxic
    rarity = np.log((total + 1) / (with_toxic * toxic_weight + with_clean * clean_weight + 1)).clip(min=0)
    likelier = np.log((with_toxic + 1) / (toxic + 2)) - np.log((with_clean + 1) / (total - toxic + 2))
    term_weights = rarity * (1 + RELEVANCE * likelier.clip(min=0))

    rows = terms.join(chosen.select("term"), "term").select("id", "label", "term", "times").orderBy("label", "id", "term").toArrow()
    coded = rows["id"].combine_chunks().dictionary_encode(null_encoding="encode")
    example, ids = coded.indices.to_numpy(), coded.dictionary
    names = vocabulary["term"].combine_chunks()
    term = pc.index_in(rows["term"].combine_chunks(), names).to_numpy().astype(np.int64)
    weight = np.log1p(rows["times"].to_numpy()) * term_weights[term]
    weight /= np.sqrt(np.bincount(example, weight**2, len(ids)).clip(min=1e-12))[example]
    labels = np.zeros(len(ids))
    labels[example] = rows["label"].to_numpy()
    blocks = -(-len(ids) // BLOCK)
    cell = term * blocks + example // BLOCK
    order = np.argsort(cell, kind="stable")
    bounds = np.zeros(len(names) * blocks)
    np.maximum.at(bounds, cell, weight)
    return ToxicityIndex(
        names,
        term_weights,
        labels,
        np.where(labels > 0, toxic_weight, clean_weight),
        ids,
        bounds.reshape(len(names), blocks),
        np.searchsorted(cell[order], np.arange(len(bounds) + 1)),
        example[order],
        weight[order],
        float(share),
    )


def _scores(index: ToxicityIndex, texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each text's score and its nearest examples."""
    bounds, codes, distinct = split_words(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pairs = []
    for form in _forms(distinct):
        term = pc.fill_null(pc.index_in(form, index.terms), -1).to_numpy(zero_copy_only=False)[codes]
        pairs.append(rows[term >= 0] * len(index.terms) + term[term >= 0])
    pairs, times = np.unique(np.concatenate(pairs), return_counts=True)
    scores, nearest = np.full(len(texts), index.prior), [np.empty(0, np.int64)] * len(texts)
    row, term = np.divmod(pairs, max(1, len(index.terms)))
    weights = np.log1p(times) * index.term_weights[term]
    cuts = np.searchsorted(row, np.arange(len(texts) + 1))
    for i, (a, z) in enumerate(zip(cuts, cuts[1:], strict=False)):
        length = np.linalg.norm(weights[a:z])
        if length > 0:
            nearest[i], cosines = index.nearest(term[a:z], weights[a:z] / length)
            near = cosines**2
            votes = near * index.stands_for[nearest[i]]
            toxic = votes @ index.labels[nearest[i]] / max(votes.sum(), 1e-12)
            scores[i] = (near.sum() * toxic + PRIOR_WEIGHT * index.prior) / (near.sum() + PRIOR_WEIGHT)
    return scores, nearest


def _score(index: ToxicityIndex, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        scores, nearest = _scores(index, batch["text"])
        yield pa.record_batch(
            {
                "id": batch["id"],
                "score": pa.array(scores),
                "nearest": pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, nearest)]), pa.int32()), index.ids.take(pa.array(np.concatenate(nearest)))
                ),
            }
        )


def _keep(index: ToxicityIndex, limit: float, text_col: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, text_col):
        yield batch.filter(pa.array(_scores(index, batch[text_col])[0] < limit))


def score_toxicity(docs: DataFrame, index: ToxicityIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score, nearest) for every row.

    ``score`` (0 to 1) estimates how likely the text is toxic; ``nearest`` has
    the ids of the labelled examples that speak for it, nearest first. A text
    without known terms, such as a null or empty one, has the share of toxic
    texts among all, and no neighbours. Repeated rows are all scored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(partial(_score, index), f"id {id_type}, score double, nearest array<{id_type}>")


def drop_toxic(docs: DataFrame, index: ToxicityIndex, limit: float = TOXIC, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, with all their columns."""
    return docs.mapInArrow(partial(_keep, index, limit, text_col), docs.schema)


def document_index(spark: SparkSession, folder: str) -> ToxicityIndex:
    """An index of labelled documents, without those of the held-out fold."""
    labels = read_table(spark, folder, "labels").where(fold(F.col("doc_id"), 4) != 2)
    chosen, share = half_positive(labels, "toxic", EXAMPLES)
    return fit_toxicity(labelled_examples(read_table(spark, folder, "documents"), chosen, "toxic", EXAMPLES), share)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document."""
    scores = score_toxicity(read_table(spark, folder, "documents"), document_index(spark, folder))
    return scores.select(
        F.col("id").alias("doc_id"),
        (fold(F.col("id"), 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
        "nearest",
    )
