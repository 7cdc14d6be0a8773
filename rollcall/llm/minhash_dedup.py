"""Near duplicates by circulant MinHash, confirmed on full sets.

Every text becomes its set of word pairs. One permutation scatters the elements
over a circle of 2^32 places; another one ranks the places, and is turned by one
place for each further coordinate of the signature. So two permutations give as
many coordinates as wanted. Texts whose signatures agree in a whole band meet,
and texts that meet are compared by their sets.

All texts of a meeting are first compared with one of them, in some rounds with
another one each time. Later, only those that are still in different components
are. A large group of near copies thus never becomes all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.components import connected_components
from rollcall.llm.pair_check import set_digest, similar_pairs
from rollcall.llm.tables import read_table, saved
from rollcall.llm.words import slices, split_words

WORDS = 2
PERCENT = 80
#: Two texts with a similarity of 0.8 miss each other in all bands once in 200,000 cases.
BANDS = 40
BAND_COORDINATES = 6
#: A sketch has so many bits at least, and twice as many as its set has elements.
SKETCH_BITS = 1024
#: So often, the texts of a meeting are compared with one of them before the rest are compared with each other.
ROUNDS = 2
SLICE_BYTES = 1 << 20
FACTORS = np.array([0x7FEB352D, 0x846CA68B], np.uint32)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mixed(state: np.ndarray, more: np.ndarray) -> np.ndarray:
    state = (state ^ more) * MULTIPLIER
    return state ^ (state >> np.uint64(32))


def shingle_sets(texts: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """The sorted set of hashed word n-grams of each text.

    A-Z count as lower case. A text of fewer words has one element for its whole
    sequence, and a text without words has none.
    """
    bounds, codes, distinct = split_words(pc.ascii_lower(texts))
    hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False) if len(distinct) else np.empty(0)
    hashes = hashes.astype(np.uint64)[codes]
    sets = []
    for start, end in zip(bounds, bounds[1:], strict=False):
        n = max(min(words, end - start), 1)
        grams = np.full(max(0, end - start - n + 1), n, np.uint64)
        for k in range(n):
            grams = _mixed(grams, hashes[start + k : start + k + len(grams)])
        sets.append(np.unique(grams))
    return sets


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """The circulant MinHash signature of each set, none of which may be empty, as one row of a matrix."""
    places = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32) * FACTORS[0]
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    out = np.empty((coordinates, len(sets)), np.uint32)
    for turn in range(coordinates):
        ranks = places + np.uint32(turn * int(FACTORS[0]) & 0xFFFFFFFF)
        ranks ^= ranks >> np.uint32(15)
        ranks *= FACTORS[1]
        np.minimum.reduceat(ranks, starts, out=out[turn])
    return out.T


def _sketch(grams: np.ndarray) -> np.ndarray:
    """For each of some classes of elements, whether their number is odd."""
    bits = SKETCH_BITS
    while bits < 2 * len(grams):
        bits *= 4
    odd = np.bincount(grams & np.uint64(bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every text its set's size and digest, and once in a task, the set's bands and sketch."""
    seen: set[int] = set()
    for batch in slices(batches, most_bytes=SLICE_BYTES):
        sets = shingle_sets(batch["text"])
        digests = [set_digest(s) for s in sets]
        fresh = []
        for i, digest in enumerate(digests):
            if len(sets[i]) and digest not in seen:
                seen.add(digest)
                fresh.append(i)
        bands, sketches = [None] * len(sets), [None] * len(sets)
        if fresh:
            found = signatures([sets[i] for i in fresh], BANDS * BAND_COORDINATES)
            keys = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(fresh), 1), np.uint64)
            for k in range(BAND_COORDINATES):
                keys = _mixed(keys, found[:, k::BAND_COORDINATES].astype(np.uint64))
            for i, band in zip(fresh, keys.view(np.int64), strict=True):
                bands[i], sketches[i] = band, _sketch(sets[i])
        yield pa.record_batch(
            {
                "id": batch["id"],
                "size": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array(digests, pa.int64()),
                "bands": pa.array(bands, pa.list_(pa.int64())),
                "sketch": pa.array(sketches, pa.list_(pa.int64())),
            }
        )


def _may_be_similar(percent: int) -> Column:
    """Whether the sizes and sketches of a and b leave them a chance.

    An element that only one of two sets has changes one bit of one sketch, so
    sketches of equal length differ in no more bits than the sets in elements.
    """
    sizes = F.col("a_size") + F.col("b_size")
    fewest_shared = F.ceil(percent * sizes / (100 + percent))
    apart = F.aggregate(
        F.zip_with("a_sketch", "b_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, more: n + more
    )
    near = (F.size("a_sketch") != F.size("b_sketch")) | (apart <= sizes - 2 * fewest_shared)
    return F.when(fewest_shared <= F.least("a_size", "b_size"), near).otherwise(False)


def _side(classes: DataFrame, side: str, *more: str) -> DataFrame:
    return classes.select(F.col("digest").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in ("size", "sketch", *more)])


def similar_sets(percent: int, first: np.ndarray, others: list[np.ndarray]) -> list[bool]:
    """Which of the sorted sets ``others`` reach the Jaccard similarity with ``first``."""
    shared = [np.count_nonzero(first[np.minimum(np.searchsorted(first, s), len(first) - 1)] == s) for s in others]
    return [100 * n >= percent * (len(first) + len(s) - n) for n, s in zip(shared, others, strict=True)]


def _members(meetings: DataFrame, roots: DataFrame | None) -> DataFrame:
    """The (band, digest, root) of the meetings that hold several components, and each one's main root."""
    if roots is None:
        return meetings.withColumns({"root": F.col("digest"), "main": F.lit(None).cast("long")})
    root = roots.select(F.col("node").alias("digest"), "root")
    members = saved(
        meetings.join(root, "digest", "left").select("band", "digest", F.coalesce("root", "digest").alias("root")), "members"
    )
    mixed = (
        members.groupBy("band", "root")
        .agg(F.count(F.lit(1)).alias("texts"))
        .groupBy("band")
        .agg(F.max_by("root", "texts").alias("main"), F.count(F.lit(1)).alias("components"))
        .where("components > 1")
        .drop("components")
    )
    return saved(members.join(mixed, "band"), "mixed")


def _pairs_with_one(members: DataFrame, classes: DataFrame, percent: int, turn: int) -> DataFrame:
    """In each meeting, one text with those of other components."""
    by_turn = F.xxhash64("digest", F.when(F.lit(turn > 0), F.col("band") + turn))
    chosen = members.groupBy("band").agg(F.min_by(F.struct(F.col("digest").alias("a"), F.col("root").alias("a_root")), by_turn).alias("one"))
    pairs = (
        members.join(saved(chosen.select("band", "one.*"), "chosen"), "band")
        .where("root != a_root")
        .select(F.least("a", "digest").alias("a"), F.greatest("a", "digest").alias("b"))
        .distinct()
    )
    return pairs.join(_side(classes, "a"), "a").join(_side(classes, "b"), "b").where(_may_be_similar(percent)).select("a", "b")


def _other_pairs(members: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """In each meeting, the texts outside its main component with all of other components."""
    outside = members.where("root != main").select("band", F.col("digest").alias("a"), F.col("root").alias("a_root"))
    # a pair that meets in several bands counts in the first
    first = F.array_min(F.array_intersect("a_bands", "b_bands")) == F.col("band")
    return (
        outside.join(_side(classes, "a", "bands"), "a")
        .join(members.withColumnRenamed("digest", "b").join(_side(classes, "b", "bands"), "b"), "band")
        .where("a_root != root and (a < b or root = main)")
        .where(F.when(_may_be_similar(percent), first).otherwise(False))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def near_duplicates(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its id, n_shingles, component_id and kept.

    Two texts are linked when the Jaccard similarity of their sets of word pairs
    is ``percent`` % or more; BANDS suits 80 % and above. ``component_id`` is the
    smallest id linked to the row's, directly or not, and ``kept`` tells whether
    it is the row's own. ``n_shingles`` is the size of the set.

    Texts without words (null, empty, blank) are linked with nothing and kept,
    and so are rows without an id. Rows that repeat a kept id are all kept.
    Other columns are ignored. Sets are compared by 64-bit hashes.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    profiles = saved(
        texts.mapInArrow(_profiles, f"id {id_type}, size long, digest long, bands array<long>, sketch array<long>"), "profiles"
    )
    named = profiles.where("id is not null and size > 0").groupBy("digest").agg(F.min("id").alias("id"), F.any_value("size").alias("size"))
    signed = profiles.where("bands is not null").dropDuplicates(["digest"]).select("digest", "bands", "sketch")
    classes = saved(named.join(signed, "digest"), "classes")

    in_band = classes.select("digest", F.explode("bands").alias("band"))
    met = saved(in_band.groupBy("band").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").drop("texts"), "met")
    meetings = saved(in_band.join(met, "band"), "meetings")
    links, roots = None, None
    for turn in range(ROUNDS + 1):
        members = _members(meetings, roots)
        pairs = _pairs_with_one(members, classes, percent, turn) if turn < ROUNDS else _other_pairs(members, classes, percent)
        similar = similar_pairs(pairs, texts, classes, shingle_sets, partial(similar_sets, percent))
        links = similar if links is None else links.union(similar)
        roots = saved(connected_components(links), "roots")

    rooted = classes.join(roots.withColumnRenamed("node", "digest"), "digest", "left").select(
        "digest", F.coalesce("root", "digest").alias("root"), "id"
    )
    smallest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    component = saved(rooted.drop("id").join(smallest, "root").select("digest", "component_id"), "components")
    alone = F.col("id").isNull() | (F.col("size") == 0)
    return (
        profiles.select("id", "size", "digest")
        .join(component, "digest", "left")
        .withColumn("component_id", F.when(alone, F.col("id")).otherwise(F.col("component_id")))
        .select(
            F.col("id").alias(id_col),
            F.col("size").alias("n_shingles"),
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )


def document_minhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, by word pairs."""
    return near_duplicates(read_table(spark, folder, "documents"))
