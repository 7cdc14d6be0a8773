"""Near duplicates: an exact Jaccard self-join on sets of word 5-grams.

Every text becomes its set of hashed 5-grams in one global order, frequent ones
last. Two sets that are similar enough must share an element within a short
prefix of each, so only texts that meet there are compared. The candidates of a
text are laid out as a prefix tree: sets with a common beginning share the
overlap counted so far, and a branch ends as soon as the elements that remain
cannot make up the overlap that is missing.

Texts with equal sets are one class from the start. The classes that meet at an
element are a crowd; elements with the same classes give one crowd. All classes
of a crowd are first compared with a few leading ones. Later only pairs from
different components are formed, so a large group of near copies never becomes
all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.components import connected_components
from rollcall.llm.pair_check import set_digest, similar_pairs
from rollcall.llm.tables import read_table, saved
from rollcall.llm.words import slices, split_words

WORDS = 5
PERCENT = 80
#: A 5-gram is frequent from this number of texts on, or from this share of all texts if more.
FREQUENT_TEXTS = 16
FREQUENT_SHARE = 20_000
#: In each crowd, all classes are first compared with so many leading ones.
LEADERS = 8
#: So many earlier crowds are remembered to tell whether two classes have met before.
EARLIER_CROWDS = 8
#: The least number of bits in a sketch; it is quadrupled until it reaches the set's size.
SKETCH_BITS = 1024
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mixed(state: np.ndarray, word: np.ndarray) -> np.ndarray:
    state = (state ^ word) * MULTIPLIER
    return state ^ (state >> np.uint64(29))


def ngram_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted set of hashed word 5-grams of each text.

    A-Z count as lower case. A text of fewer words has one element for its whole
    sequence, and a text without words has none.
    """
    bounds, codes, distinct = split_words(pc.ascii_lower(texts))
    if not len(codes):
        return [np.empty(0, np.uint64)] * len(texts)
    words = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)[codes]
    grams = np.full(max(0, len(words) - WORDS + 1), WORDS, np.uint64)
    for k in range(WORDS):
        grams = _mixed(grams, words[k : k + len(grams)])
    lengths = np.diff(bounds)
    short = lengths.clip(max=WORDS - 1).astype(np.uint64)
    for k in range(WORDS - 1):
        more = lengths > k
        short[more] = _mixed(short[more], words[bounds[:-1][more] + k])
    return [
        np.unique(grams[start : start + n - WORDS + 1]) if n >= WORDS else short[i : i + (n > 0)]
        for i, (start, n) in enumerate(zip(bounds, lengths, strict=False))
    ]


def _sketch(grams: np.ndarray) -> np.ndarray:
    """For each of some classes of elements, whether their number is odd."""
    bits = SKETCH_BITS
    while bits < len(grams):
        bits *= 4
    odd = np.bincount(grams & np.uint64(bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every text its set's size, digest and sketch; besides, 5-grams that several texts of a batch share."""
    for batch in slices(batches):
        sets = ngram_sets(batch["text"])
        yield pa.record_batch(
            {
                "id": batch["id"],
                "size": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array([set_digest(s) for s in sets], pa.int64()),
                "gram": pa.nulls(len(sets), pa.int64()),
                "sketch": pa.array([_sketch(s) for s in sets], pa.list_(pa.int64())),
            }
        )
        grams, counts = np.unique(np.concatenate(sets), return_counts=True)
        shared = counts >= 3
        yield pa.record_batch(
            {
                "id": pa.nulls(shared.sum(), batch["id"].type),
                "size": pa.array(counts[shared], pa.int64()),
                "digest": pa.nulls(shared.sum(), pa.int64()),
                "gram": pa.array(grams[shared].view(np.int64)),
                "sketch": pa.nulls(shared.sum(), pa.list_(pa.int64())),
            }
        )


def _prefixes(frequent: np.ndarray, percent: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The elements in the prefix of every distinct set."""
    seen: set[int] = set()
    likely = np.zeros(1 << 22, bool)
    likely[frequent & np.uint64(len(likely) - 1)] = True
    for batch in slices(batches):
        grams, digests = [], []
        for s in ngram_sets(batch["text"]):
            digest = set_digest(s)
            if not len(s) or digest in seen:
                continue
            seen.add(digest)
            length = len(s) - -(-percent * len(s) // 100) + 1
            late = likely[s & np.uint64(len(likely) - 1)]
            if late.any():
                at = np.searchsorted(frequent, s[late])
                late[late] = frequent[np.minimum(at, len(frequent) - 1)] == s[late]
            prefix = np.concatenate([s[~late], s[late]])[:length]
            grams.append(prefix)
            digests.append(np.full(length, digest))
        if grams:
            yield pa.record_batch(
                {"gram": np.concatenate(grams).view(np.int64), "digest": np.concatenate(digests)}
            )


def similar_sets(probe: np.ndarray, others: list[np.ndarray], percent: int = PERCENT) -> list[bool]:
    """Which of the sorted sets ``others`` reach the Jaccard similarity with ``probe``.

    The sets are visited in the order of a depth-first walk of their prefix
    tree. ``overlap[d]`` is the overlap of the current branch down to depth d.
    """
    similar = [False] * len(others)
    branch, overlap = np.empty(0, np.uint64), np.zeros(1, np.int64)
    for i in sorted(range(len(others)), key=lambda i: others[i].byteswap().tobytes()):
        leaf = others[i]
        missing = -(-percent * (len(probe) + len(leaf)) // (100 + percent))
        common = min(len(branch), len(leaf), len(overlap) - 1)
        apart = np.flatnonzero(branch[:common] != leaf[:common])
        depth = int(apart[0]) if len(apart) else common
        branch, overlap = leaf, overlap[: depth + 1]
        while depth < len(leaf) and overlap[-1] + len(leaf) - depth >= missing:
            part = leaf[depth : depth + 64]
            at = np.searchsorted(probe, part)
            hit = probe[np.minimum(at, len(probe) - 1)] == part
            overlap = np.concatenate([overlap, overlap[-1] + np.cumsum(hit)])
            depth += len(part)
        similar[i] = depth == len(leaf) and bool(overlap[-1] >= missing)
    return similar


def _may_be_similar(percent: int) -> Column:
    """Whether the sizes and sketches of a and b leave them a chance.

    An element that only one of two sets has changes one bit of one sketch, so
    sketches of equal length differ in no more bits than the sets in elements.
    """
    sizes = F.col("a_size") + F.col("b_size")
    shared = F.ceil(percent * sizes / (100 + percent))
    bits = F.aggregate(
        F.zip_with("a_sketch", "b_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, more: n + more
    )
    fits = shared <= F.least("a_size", "b_size")
    return F.when(fits, (F.size("a_sketch") != F.size("b_sketch")) | (bits <= sizes - 2 * shared)).otherwise(False)


def _sketched(classes: DataFrame, side: str) -> DataFrame:
    return classes.select(F.col("digest").alias(side), F.col("size").alias(f"{side}_size"), F.col("sketch").alias(f"{side}_sketch"))


def _first_pairs(meetings: DataFrame) -> DataFrame:
    """In each crowd, all classes with those that lead it."""
    leaders = meetings.where("leads").select("crowd", F.col("digest").alias("a"))
    return leaders.join(meetings.withColumnRenamed("digest", "b"), "crowd").where("a < b").select("a", "b")


def _other_pairs(meetings: DataFrame, roots: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Behind the leading classes, those outside a crowd's largest component with all of other components.

    Near copies meet in many crowds. Each row names the crowds that its class was in just before, and a pair that
    has met in one of them is not formed again.
    """
    root = roots.select(F.col("node").alias("digest"), "root")
    followers = saved(
        meetings.where("not leads")
        .join(root, "digest", "left")
        .select("crowd", "digest", F.coalesce("root", "digest").alias("root")),
        "followers",
    )
    mixed = (
        followers.groupBy("crowd", "root")
        .agg(F.count(F.lit(1)).alias("classes"))
        .groupBy("crowd")
        .agg(F.max_by("root", "classes").alias("main"), F.count(F.lit(1)).alias("components"))
        .where("components > 1")
    )
    just_before = Window.partitionBy("digest").orderBy("crowd").rowsBetween(-EARLIER_CROWDS, -1)
    rows = saved(
        followers.join(mixed.drop("components"), "crowd").withColumn("before", F.collect_list("crowd").over(just_before)),
        "crowds",
    )
    outside = rows.where("root != main").select(
        "crowd", F.col("digest").alias("a"), F.col("root").alias("a_root"), F.col("before").alias("a_before")
    )
    all_b = rows.withColumnRenamed("digest", "b").join(_sketched(classes, "b"), "b")
    return (
        outside.join(_sketched(classes, "a"), "a")
        .join(all_b, "crowd")
        .where("a_root != root and (a < b or root = main) and not arrays_overlap(a_before, before)")
        .where(_may_be_similar(percent))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its id, n_shingles and component_id: the smallest id linked to it, directly or not.

    Two texts are linked when the Jaccard similarity of their sets of word
    5-grams is ``percent`` % or more. Texts without words (null, empty, blank)
    are linked with nothing, and neither is a row without an id to name it by.
    Repeated rows are all returned. Sets are compared by 64-bit hashes.

    The list of frequent 5-grams, which every task holds, has at most
    FREQUENT_SHARE times the mean set size entries.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    profiles = saved(
        texts.mapInArrow(_profiles, f"id {id_type}, size long, digest long, gram long, sketch array<long>"), "profiles"
    )
    rows = profiles.where("digest is not null")
    least = max(FREQUENT_TEXTS, rows.count() // FREQUENT_SHARE)
    common = profiles.where("gram is not null").groupBy("gram").agg(F.sum("size").alias("texts")).where(F.col("texts") >= least)
    frequent = np.sort(common.select("gram").toPandas()["gram"].to_numpy(np.int64).view(np.uint64))
    classes = saved(
        rows.where("size > 0 and id is not null")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.any_value("size").alias("size"), F.any_value("sketch").alias("sketch")),
        "classes",
    )

    at_gram = Window.partitionBy("gram")
    meetings = saved(
        texts.select("text")
        .mapInArrow(partial(_prefixes, frequent, percent), "gram long, digest long")
        .repartition("gram")
        .distinct()
        .withColumn("crowd", F.bit_xor("digest").over(at_gram))
        .withColumn("place", F.row_number().over(at_gram.orderBy("digest")))
        .where("place > 1 or crowd != digest")
        .select("crowd", "digest", (F.col("place") <= LEADERS).alias("leads"))
        .distinct(),
        "meetings",
    )

    def verified(pairs: DataFrame) -> DataFrame:
        return similar_pairs(pairs, texts, classes, ngram_sets, partial(similar_sets, percent=percent))

    pairs = _first_pairs(meetings).distinct().join(_sketched(classes, "a"), "a").join(_sketched(classes, "b"), "b")
    first = saved(pairs.where(_may_be_similar(percent)).select("a", "b"), "first-pairs")
    links = verified(first)
    roots = saved(connected_components(links), "roots")
    others = saved(_other_pairs(meetings, roots, classes, percent).join(first, ["a", "b"], "left_anti"), "other-pairs")
    if not others.isEmpty():
        links = links.union(verified(others))
        roots = saved(connected_components(links), "roots")
    named = classes.join(roots.withColumnRenamed("node", "digest"), "digest", "left").select(
        "digest", F.coalesce("root", "digest").alias("root"), "id"
    )
    smallest = saved(named.groupBy("root").agg(F.min("id").alias("component_id")), "components")
    named = saved(named.join(smallest, "root").select("digest", "component_id"), "named")
    own = F.col("id").isNull() | (F.col("size") == 0)
    return rows.join(named, "digest", "left").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.when(own, F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose id is not the smallest of their group of near duplicates."""
    found = near_duplicates(docs, percent, id_col, text_col)
    dropped = saved(found.where(F.col(id_col) != F.col("component_id")).select(id_col), "dropped")
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))
