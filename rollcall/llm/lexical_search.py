"""Ranked lexical search: the best documents for each of some short texts, one term at a time.

The documents become an index that holds, for every document, the terms that
any item asks for. Each task goes through the postings of its documents term by
term, the rarest first. A document gets an accumulator when a term first meets
it, until the terms that remain could no longer lift a new one to the kth best
score. From then on only the accumulators that still can win are kept, and
brought to their exact scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.tables import read_table, saved
from rollcall.llm.words import slices, split_words

RESULTS = 10
#: Items are searched in blocks that hold about so many terms.
BLOCK_TERMS = 1 << 17
#: Every byte with ASCII letters in lower case, and a space for other ASCII characters than letters and digits.
_TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))


def split_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The terms of each text, as ``split_words`` gives words.

    A term is a stretch of ASCII letters, digits and any characters beyond
    ASCII; only A-Z count as lower case. A null text has none.
    """
    texts = pa.concat_arrays([pc.fill_null(texts, "")])
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer(data.to_pybytes().translate(_TERM_BYTES)) if data else data
    return split_words(pa.Array.from_buffers(texts.type, len(texts), [None, offsets, plain], offset=texts.offset))


def _item_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        bounds, codes, distinct = split_terms(batch["text"])
        rows = np.repeat(np.arange(len(batch)), np.diff(bounds))
        yield pa.record_batch({"item": batch["item"].take(pa.array(rows)), "term": distinct.take(pa.array(codes))})


def _postings(vocabulary: pa.Array, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every document its number of terms, and those of the vocabulary with their numbers."""
    for batch in slices(batches):
        bounds, codes, distinct = split_terms(batch["text"])
        known = pc.fill_null(pc.index_in(distinct, vocabulary), -1).to_numpy(zero_copy_only=False)[codes]
        rows = np.repeat(np.arange(len(batch)), np.diff(bounds))[known >= 0]
        pairs, times = np.unique(rows * len(vocabulary) + known[known >= 0], return_counts=True)
        row, term = np.divmod(pairs, len(vocabulary))
        cuts = pa.array(np.searchsorted(row, np.arange(len(batch) + 1)), pa.int32())
        yield pa.record_batch(
            {
                "id": batch["id"],
                "length": pa.array(np.diff(bounds), pa.int64()),
                "terms": pa.ListArray.from_arrays(cuts, pa.array(term, pa.int32())),
                "times": pa.ListArray.from_arrays(cuts, pa.array(times, pa.int32())),
            }
        )


class Queries(NamedTuple):
    """Some items with what scoring needs to know about the corpus.

    ``terms`` holds the terms of each item, the rarest first, and ``weights``
    the weight of every term.
    """

    ids: pa.Array
    terms: list[np.ndarray]
    weights: np.ndarray
    documents: int
    all_terms: int
    k: int


def best_documents(
    terms: np.ndarray, starts: np.ndarray, docs: np.ndarray, gains: np.ndarray, scores: np.ndarray, least: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Documents that score ``least`` or more, the k best and all that equal the last of them included.

    The postings of term t are ``docs`` and ``gains`` from ``starts[t]`` to
    ``starts[t + 1]``, by ascending document, with gains above 0. ``scores`` is scratch space of
    zeros and is left so. Returns the documents and their exact scores.
    """
    terms = terms[starts[terms] < starts[terms + 1]]
    bounds = [gains[starts[t] : starts[t + 1]].max() for t in terms]
    rest = [*np.cumsum(bounds[::-1])[::-1].tolist(), 0]
    open_docs = np.empty(0, np.int64)
    done = 0
    while done < len(terms) and rest[done] >= least:
        at = slice(starts[terms[done]], starts[terms[done] + 1])
        open_docs = np.concatenate([open_docs, docs[at][scores[docs[at]] == 0]])
        scores[docs[at]] += gains[at]
        done += 1
        if len(open_docs) >= k:
            least = max(least, int(np.partition(scores[open_docs], -k)[-k]))
    found = np.unique(open_docs)
    totals = scores[found]
    scores[found] = 0
    for i in range(done, len(terms) + 1):
        hopeful = totals + rest[i] >= least
        found, totals = found[hopeful], totals[hopeful]
        if i < len(terms):
            at = slice(starts[terms[i]], starts[terms[i] + 1])
            place = np.minimum(np.searchsorted(docs[at], found), at.stop - at.start - 1)
            totals += np.where(docs[at][place] == found, gains[at][place], 0)
            if len(totals) >= k:
                least = max(least, int(np.partition(totals, -k)[-k]))
    return found, totals


def _leading(rows: pa.Table, k: int) -> pa.Table:
    """The first k rows of each item, by falling score and rising id."""
    rows = rows.take(
        pc.sort_indices(rows, [("item", "ascending"), ("score", "descending"), ("id", "ascending")], null_placement="at_start")
    )
    item = rows["item"].to_numpy()
    return rows.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < k))


def _search(queries: Queries, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best documents of the task for each item."""
    best = None
    for batch in batches:
        if not len(batch):
            continue
        counts = pc.list_value_length(batch["terms"]).to_numpy()
        docs = np.repeat(np.arange(len(batch)), counts)
        term, times = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
        share = np.array([10 + 90 * n * queries.documents // max(1, queries.all_terms) for n in batch["length"].to_pylist()])
        gains = queries.weights[term] * (1_000_000_000 * times // (1000 * times + 8 * share[docs]))
        order = np.argsort(term, kind="stable")
        order = order[gains[order] > 0]
        term, docs, gains = term[order], docs[order], gains[order]
        starts = np.searchsorted(term, np.arange(len(queries.weights) + 1))
        least = np.ones(len(queries.terms), np.int64)
        if best is not None:
            item, place = np.unique(best["item"].to_numpy(), return_index=True)
            full = np.diff(place, append=len(best)) == queries.k
            last = np.append(place, len(best))[1:] - 1
            least[item[full]] = best["score"].to_numpy()[last[full]]
        scores = np.zeros(len(batch), np.int64)
        found = [
            best_documents(terms, starts, docs, gains, scores, int(floor), queries.k)
            for terms, floor in zip(queries.terms, least, strict=True)
        ]
        rows = pa.table(
            {
                "item": np.repeat(np.arange(len(found)), [len(f) for f, _ in found]),
                "id": batch["id"].take(pa.array(np.concatenate([f for f, _ in found]))),
                "score": np.concatenate([s for _, s in found]),
            }
        )
        best = _leading(rows if best is None else pa.concat_tables([best, rows]), queries.k)
    if best is not None:
        best = best.set_column(0, "item", queries.ids.take(best["item"]))
        yield from best.combine_chunks().to_batches()


def _block_results(texts: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(item, id, score): for each item, the best documents of every task."""
    terms = items.groupBy("item").agg(F.collect_set("term").alias("terms")).toArrow().combine_chunks()
    flat = terms["terms"].combine_chunks().flatten()
    vocabulary = flat.unique()
    id_type, item_type = (df.schema[c].dataType.simpleString() for df, c in ((texts, "id"), (items, "item")))
    index = saved(
        texts.mapInArrow(
            partial(_postings, vocabulary), f"id {id_type}, length long, terms array<int>, times array<int>"
        ),
        "postings",
    )
    documents, all_terms = index.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()])
    lengths = pc.list_value_length(terms["terms"]).to_numpy()
    codes = np.split(pc.index_in(flat, vocabulary).to_numpy(), np.cumsum(lengths)[:-1])
    rarest_first = [c[np.lexsort((c, holding[c]))] for c in codes]
    queries = Queries(terms["item"].combine_chunks(), rarest_first, weights, documents, all_terms, k)
    return index.mapInArrow(partial(_search, queries), f"item {item_type}, id {id_type}, score long")


def ranked_search(
    docs: DataFrame,
    items: DataFrame,
    k: int = RESULTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(item, rank, id, score): for each item the k best documents that score above 0, or all if there are fewer.

    Every document is searched, and scores are exact. A term counts by how few
    documents hold it, and by its share of a document, less so in long ones.
    Equal scores go by ascending id, a null id first.

    Items with the same id count as one item with the terms of all of them. An
    item without terms finds nothing, and a document without terms is not found.
    Repeated documents are ranked one by one. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    item_type = asked.schema["item"].dataType.simpleString()
    terms = saved(asked.mapInArrow(_item_terms, f"item {item_type}, term string").distinct(), "item-terms")
    blocks = max(1, -(-terms.count() // BLOCK_TERMS))
    block = F.pmod(F.xxhash64("item"), F.lit(blocks))
    found = reduce(DataFrame.union, [_block_results(texts, terms.where(block == b), k) for b in range(blocks)])
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("item", "rank", "id", "score")


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that come closest to each benchmark item."""
    found = ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
