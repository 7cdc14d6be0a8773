"""Sharding a corpus into ranges of nearly equal size.

Equal texts form one atomic group, so copies never straddle shards. Groups are
ordered by a hash of their text. The smallest capacity at which a greedy pass
needs no more than the wanted number of shards is found by binary search, and
the order is cut where that pass cuts it.

The driver never sees all groups. It starts from the total sizes of a few
thousand hash ranges and asks for finer ranges only where a cut may fall, until
each such range holds one group; the capacity found is therefore exact.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.tables import read_table, saved
from rollcall.plans.catalog import sequential_ids

FIRST_BITS = 12
MORE_BITS = 8


class HashRange(NamedTuple):
    """The groups whose hash starts with the same ``bits`` bits."""

    start: int
    bits: int
    size: int
    groups: int


def _ranges(groups: DataFrame, bits: int, within: list[HashRange] | None = None) -> list[HashRange]:
    """Total sizes by the first ``bits`` bits of the hash, all or within some wider ranges."""
    if within:
        wide = 64 - within[0].bits
        groups = groups.where(F.shiftright("hash", wide).isin([r.start >> wide for r in within]))
    rows = (
        groups.groupBy(F.shiftright("hash", 64 - bits).alias("head"))
        .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("groups"))
        .collect()
    )
    return [HashRange(r["head"] << (64 - bits), bits, r["size"], r["groups"]) for r in rows]


class _Line:
    """The ranges side by side, with greedy walks over them."""

    def __init__(self, ranges: list[HashRange]):
        self.ranges = sorted(ranges)
        self.ends = list(accumulate((r.size for r in self.ranges), initial=0))
        self.total = self.ends[-1]

    def walk(self, capacity: int, shards: int, split: bool) -> list[int]:
        """Where each shard ends. ``split``: ranges of several groups may be cut anywhere."""
        at, cuts = 0, []
        for _ in range(shards):
            to = min(at + capacity, self.total)
            i = bisect_right(self.ends, to) - 1
            inside = to > self.ends[i] and self.ranges[i].groups > 1
            at = to if split and inside else max(at, self.ends[i])
            cuts.append(at)
        return cuts

    def least(self, shards: int, split: bool) -> int:
        """The smallest capacity whose walk reaches the end."""
        low, high = 0, self.total
        while low < high:
            middle = (low + high) // 2
            if self.walk(middle, shards, split)[-1] >= self.total:
                high = middle
            else:
                low = middle + 1
        return low

    def open_ranges(self, shards: int) -> list[HashRange]:
        """Ranges of several groups in which a cut of the best division may fall."""
        first = self.walk(self.least(shards, True), shards, False)
        last = self.walk(self.least(shards, False), shards, True)
        found = {
            r
            for a, b in zip(first, last, strict=True)
            for r in self.ranges[max(0, bisect_right(self.ends, a) - 1) : bisect_left(self.ends, b)]
            if r.groups > 1
        }
        return sorted(found)


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """The first hash of every shard but the first, for groups (hash, size).

    Where a few huge groups leave shards unused, these halve the fullest of the
    ranges that can still be cut.
    """
    line = _Line(_ranges(groups, FIRST_BITS))
    while unclear := line.open_ranges(shards):
        widest = min(r.bits for r in unclear)
        unclear = [r for r in unclear if r.bits == widest]
        finer = _ranges(groups, min(64, widest + MORE_BITS), unclear)
        line = _Line([*(set(line.ranges) - set(unclear)), *finer])
    cuts = {at for at in line.walk(line.least(shards, False), shards, False) if 0 < at < line.total}
    while len(cuts) < shards - 1:
        edges = [0, *sorted(cuts), line.total]
        halves = []
        for a, b in zip(edges, edges[1:], strict=False):
            inner = line.ends[bisect_right(line.ends, a) : bisect_left(line.ends, b)]
            if inner:
                halves.append((b - a, min(inner, key=lambda at, mid=(a + b) / 2: abs(at - mid))))
        if not halves:
            break
        cuts.add(max(halves)[1])
    return [line.ranges[bisect_left(line.ends, at)].start for at in sorted(cuts)]


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row its id, size, text_crc32, shard and slot (its place there, from 0).

    The size is the text's length in UTF-8 bytes plus one, so a null or empty
    text has size 1; those two are equal. Repeated rows and ids each take a slot
    of their own. No rows give no shards. Other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = saved(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("hash"),
        ),
        "sizes",
    )
    groups = saved(rows.groupBy("hash").agg(F.sum("size").alias("size")), "groups")
    shard = F.lit(0)
    for start in shard_starts(groups, shards):
        shard = shard + (F.col("hash") >= start).cast("int")
    placed = rows.withColumn("shard", shard)
    before, first = 1, F.lit(None).cast("long")
    for r in placed.groupBy("shard").count().orderBy("shard").collect():
        first = F.when(F.col("shard") == r["shard"], before).otherwise(first)
        before += r["count"]
    numbered = sequential_ids(placed, [F.col("shard"), F.col("hash"), F.col("doc_id")], "place")
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("place") - first).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return assign_shards(read_table(spark, folder, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
