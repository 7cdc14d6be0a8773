"""Approximate nearest neighbours by inner product with a tree of k-means clusters.

The tree is fitted on a bounded sample and holds every vector in one of its
leaves. A search takes nodes from a priority queue, the most promising first,
and so meets the leaves in order of promise. How many leaves it visits is
calibrated: the number widens until the sample's own neighbours, known from
brute force, are found at the wanted recall. A query whose leaves hold too few
vectors goes on to further ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from heapq import heappop, heappush
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.tables import read_table, saved

SAMPLE = 16_384
BRANCHES = 8
LEAF_SAMPLE = 64
PROBES = 256
RECALL = 0.96
NEIGHBOURS = 20
#: About so many vectors and queries meet in one matrix product.
BLOCK = 2_048


class Node(NamedTuple):
    """A cluster: its centre, its spread, and its children or the number of its leaf."""

    centre: np.ndarray
    spread: float
    children: list[Node]
    leaf: int


def _clusters(vectors: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Lloyd's algorithm for a few rounds: the cluster of each vector."""
    centres = vectors[rng.choice(len(vectors), k, replace=False)]
    for _ in range(10):
        nearest = np.argmax(vectors @ centres.T - (centres**2).sum(1) / 2, axis=1)
        centres = np.stack([vectors[nearest == c].mean(0) if (nearest == c).any() else centres[c] for c in range(k)])
    return nearest


class ClusterTree:
    """A tree of k-means clusters; ``visits`` leaves are searched for each query."""

    def __init__(self, sample: np.ndarray, k: int = NEIGHBOURS, recall: float = RECALL):
        self.leaves: list[np.ndarray] = []
        self.root = self._node(sample, np.random.default_rng(0))
        self.sample, self.sample_leaf = sample, self.leaf_of(sample)
        self.visits = self._calibrated(sample, k, recall)

    def _node(self, vectors: np.ndarray, rng: np.random.Generator) -> Node:
        centre = vectors.mean(0)
        spread = float(np.sqrt(((vectors - centre) ** 2).sum(1).mean() / len(centre)))
        if len(vectors) > LEAF_SAMPLE:
            cluster = _clusters(vectors, BRANCHES, rng)
            parts = [vectors[cluster == c] for c in np.unique(cluster)]
            if len(parts) > 1:
                return Node(centre, spread, [self._node(p, rng) for p in parts], -1)
        self.leaves.append(centre)
        return Node(centre, spread, [], len(self.leaves) - 1)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf with the nearest centre."""
        centres = np.stack(self.leaves)
        return np.argmax(vectors @ centres.T - (centres**2).sum(1) / 2, axis=1)

    def best_leaves(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, those of the most promising branches first."""
        length, order = float(np.linalg.norm(query)), count()
        queue = [(0.0, next(order), self.root)]
        while queue:
            node = heappop(queue)[2]
            if not node.children:
                yield node.leaf
            for child in node.children:
                heappush(queue, (-float(query @ child.centre) - 2 * length * child.spread, next(order), child))

    def _calibrated(self, sample: np.ndarray, k: int, recall: float) -> int:
        """The least number of leaves that hold the wanted share of the sample's neighbours."""
        ranks = []
        for i in range(0, len(sample), max(1, len(sample) // PROBES)):
            products = sample @ sample[i]
            products[i] = -np.inf
            nearest = np.argsort(-products, kind="stable")[: min(k, len(sample) - 1)]
            place = np.empty(len(self.leaves), int)
            place[list(self.best_leaves(sample[i]))] = np.arange(1, len(self.leaves) + 1)
            ranks.append(place[self.sample_leaf[nearest]])
        found = np.sort(np.concatenate(ranks))
        return int(found[min(len(found) - 1, int(recall * len(found)))]) if len(found) else 1


    def floor(self, query: np.ndarray, leaves: list[int], k: int) -> float:
        """A product that the k-th neighbour found in these leaves reaches, as the sample shows."""
        near = np.isin(self.sample_leaf, leaves)
        # one more than k, as the query itself may be in the sample
        return float(np.partition(self.sample[near] @ query, -k - 1)[-k - 1]) - 1e-9 if near.sum() > k else -np.inf


def _is_vector(vector: Column) -> Column:
    """Whether a vector takes part: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy().reshape(len(column), -1)


def _place(tree: ClusterTree, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            leaves = tree.leaf_of(_matrix(batch["vector"]))
            yield pa.record_batch({**{c: batch[c] for c in ("id", "vector")}, "leaf": pa.array(leaves.astype(np.int32))})


def _leaves_to_visit(tree: ClusterTree, held: np.ndarray, k: int, query: np.ndarray) -> list[int]:
    """The calibrated number of leaves, and further ones until they hold the query and k others."""
    leaves, met = [], 0
    for leaf in tree.best_leaves(query):
        if len(leaves) >= tree.visits and met > k:
            break
        leaves.append(leaf)
        met += held[leaf]
    return leaves


def _visit(tree: ClusterTree, held: np.ndarray, k: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            vectors = _matrix(batch["vector"])
            leaves = [_leaves_to_visit(tree, held, k, v) for v in vectors]
            floors = [tree.floor(v, near, k) for v, near in zip(vectors, leaves, strict=True)]
            columns = {"leaves": pa.array(leaves, pa.list_(pa.int32())), "floor": pa.array(floors)}
            yield pa.record_batch({**{c: batch[c] for c in ("id", "vector")}, **columns})


def _nearest_in_block(k: int, queries: pa.Table, vectors: pa.Table) -> pa.Table:
    """For each query the k nearest vectors of this block that lie in leaves it visits."""
    found: dict[str, list[np.ndarray]] = {"query_id": [np.empty(0, np.int64)], "id": [np.empty(0, np.int64)], "score": [np.empty(0)]}
    if len(queries) and len(vectors):
        query_ids, ids, leaf = (t.to_numpy() for t in (queries["id"], vectors["id"], vectors["leaf"]))
        scores = _matrix(queries["vector"]) @ _matrix(vectors["vector"]).T
        floors, visited = queries["floor"].to_numpy(), queries["leaves"].to_pylist()
        for query, row, floor, leaves in zip(query_ids, scores, floors, visited, strict=True):
            open_to = np.flatnonzero((row >= floor) & (ids != query))
            open_to = open_to[np.isin(leaf[open_to], leaves)]
            if len(open_to) > k:
                kept = row[open_to]
                open_to = open_to[kept >= np.partition(kept, -k)[-k]]
            best = open_to[np.lexsort((ids[open_to], -row[open_to]))[:k]]
            found["query_id"].append(np.full(len(best), query))
            found["id"].append(ids[best])
            found["score"].append(row[best])
    return pa.table({c: np.concatenate(parts) for c, parts in found.items()})


def fit_tree(vectors: DataFrame, k: int = NEIGHBOURS, recall: float = RECALL) -> ClusterTree:
    """A tree for vectors (id, vector), fitted on SAMPLE of them chosen by a hash of their ids."""
    sample: pd.DataFrame = vectors.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toPandas()
    return ClusterTree(np.stack(sample["vector"].to_list()), k, recall)


def search_vectors(
    table: DataFrame,
    is_query: Column,
    k: int = NEIGHBOURS,
    recall: float = RECALL,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank, id, score): the k vectors with the largest inner product found for each query.

    Queries are the rows of ``table`` for which ``is_query`` holds, searched
    against all others; ties go to the smaller id. Vectors that are null, zero,
    not finite or not of the most common length take no part, nor do rows
    without an id. Repeated rows are found as often as they occur.
    """
    spark = table.sparkSession
    rows = table.where(_is_vector(F.col(vector_col)) & F.col(id_col).isNotNull())
    length = rows.agg(F.mode(F.size(vector_col))).first()[0]
    rows = rows.where(F.size(vector_col) == F.lit(length))
    as_vector = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")]
    vectors = rows.select(*as_vector)
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    tree = fit_tree(vectors, k, recall)
    placed = saved(vectors.mapInArrow(partial(_place, tree), "id long, vector array<double>, leaf int"), "leaves")
    # repeated ids count once, as a query is no neighbour of its own copies
    held = np.zeros(len(tree.leaves), int)
    for r in placed.groupBy("id").agg(F.min("leaf").alias("leaf")).groupBy("leaf").count().collect():
        held[r["leaf"]] = r["count"]
    queries = saved(
        rows.where(is_query).select(*as_vector).mapInArrow(partial(_visit, tree, held, k), "id long, vector array<double>, leaves array<int>, floor double"),
        "queries",
    )

    # several small leaves share a block, and a large one is dealt to several
    sizes = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}
    group, groups, filled = {}, [], BLOCK
    for leaf in sorted(sizes):
        if filled + sizes[leaf] > BLOCK:
            groups.append(0)
            filled = 0
        filled += sizes[leaf]
        groups[-1] = filled
        group[leaf] = len(groups) - 1
    blocks = [-(-n // BLOCK) for n in groups]
    query_blocks = max(1, -(-queries.count() // BLOCK))
    group_of = F.array(*[F.lit(group.get(leaf, -1)) for leaf in range(len(tree.leaves))])
    blocks_of = F.array(*[F.lit(n) for n in blocks])
    to_group = F.element_at(group_of, F.col("leaf") + 1)
    left = queries.select(
        "*",
        F.pmod(F.xxhash64("id"), F.lit(query_blocks)).alias("query_block"),
        F.explode(F.array_distinct(F.transform("leaves", lambda leaf: F.element_at(group_of, leaf + 1)))).alias("group"),
    ).where("group >= 0")
    left = left.withColumn("block", F.explode(F.sequence(F.lit(0), F.element_at(blocks_of, F.col("group") + 1) - 1)))
    right = placed.select(
        "*",
        to_group.alias("group"),
        F.pmod(F.xxhash64("id"), F.element_at(blocks_of, to_group + 1)).cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("query_block"),
    )
    keys = ["group", "block", "query_block"]
    found = (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(lambda q, v: _nearest_in_block(k, q, v), "query_id long, id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    found = search_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.withColumnRenamed("id", "vec_id").select("query_id", "rank", "vec_id", "score")
