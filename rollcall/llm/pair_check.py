"""Comparing the sets of candidate pairs of texts, without sending whole sets for every pair."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.tables import saved
from rollcall.llm.words import slices

#: A text is compared with so many others in one partition.
COMPARISONS = 512
#: Up to so many ids are sent to all tasks to find their texts (some 100 MB); more are joined.
BROADCAST_IDS = 4_000_000

Sets = Callable[[pa.Array], list[np.ndarray]]
#: Which of some sets are similar to the first one.
Similar = Callable[[np.ndarray, list[np.ndarray]], "list[bool]"]


def set_digest(grams: np.ndarray) -> int:
    """A 64-bit digest of a sorted set of 64-bit elements."""
    return int.from_bytes(blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True)


def _with_digests(sets: Sets, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        digests = pa.array([set_digest(s) for s in sets(batch["text"])], pa.int64())
        yield pa.record_batch({"digest": digests, "text": batch["text"]})


def _compared(sets: Sets, similar: Similar, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The similar pairs of rows that begin, for every a, with the text of a itself."""
    first = np.empty(0, np.uint64)
    for batch in slices(batches):
        a, b = batch["a"].to_numpy(), batch["b"].to_numpy()
        found = sets(batch["text"])
        linked = np.zeros(len(batch), bool)
        starts = np.unique(np.concatenate([[0], np.flatnonzero(a == b)]))
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            if a[start] == b[start]:
                first, start = found[start], start + 1
            linked[start:end] = similar(first, found[start:end])
        yield pa.record_batch({"a": a[linked], "b": b[linked]})


def similar_pairs(pairs: DataFrame, texts: DataFrame, classes: DataFrame, sets: Sets, similar: Similar) -> DataFrame:
    """The pairs (a, b) of different set digests whose full sets are similar.

    texts has id and text, and classes an id for each digest. The texts that a
    is compared with stand behind its own in one partition, so its set is built
    once. If there are many, they are dealt to several, each with a's text in front.
    """
    pairs = saved(pairs, "pairs")
    parts = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / COMPARISONS).alias("parts"))
    dealt = pairs.join(parts, "a").select("a", F.pmod(F.xxhash64("b"), "parts").alias("part"), "b")
    leading = parts.select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("a").alias("b"))
    wanted = pairs.select(F.col("a").alias("digest")).union(pairs.select("b")).distinct()
    ids = saved(classes.join(wanted, "digest").select("id").distinct(), "ids")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    found = saved(
        texts.join(ids, "id", "left_semi")
        .select("text")
        .mapInArrow(partial(_with_digests, sets), "digest long, text string")
        .dropDuplicates(["digest"]),
        "texts",
    )
    rows = dealt.union(leading).join(found, F.col("b") == F.col("digest")).select("a", "part", "b", "text")
    in_order = rows.repartition("a", "part").sortWithinPartitions("a", "part", F.col("a") != F.col("b"))
    return saved(in_order.select("a", "b", "text").mapInArrow(partial(_compared, sets, similar), "a long, b long"), "similar")
