"""Alignment of two tokenizers: which of their tokens stand for the same stretch of text.

Both token lists of a text become lists of byte offsets at which tokens end. The
shorter list is looked up in the longer one by galloping search. The offsets
found in both cut the tokens into groups, and tokens of one group are linked.
How many documents link two ids tells how well these stand for each other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.tables import read_table, saved
from rollcall.llm.words import slices

#: How the byte-level tokenizer cuts texts before it merges.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: In each pass of the search, every so many-th value is found before those between them.
STRIDE = 8
#: So many of the commonest pairs of ids are sent to all tasks (17 bytes each); the others are joined.
COMMON_PAIRS = 1 << 20
SLICE_BYTES = 1 << 19
#: Tasks hold a row group of aligned rows until it is full.
ROW_GROUP_BYTES = 16 << 20


class ByteLevelTokens:
    """A byte-level BPE vocabulary, from its JSON file, whose ids follow the order of its merges."""

    def __init__(self, description: bytes):
        content = json.loads(description)
        special = {token["content"] for token in content["added_tokens"]}
        vocabulary = content["model"]["vocab"]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
        self.pieces = [b""] * (max(vocabulary.values()) + 1)
        for token, i in ranks.items():
            self.pieces[i] = token
        self._encoding = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text behind a space; special tokens count as plain text."""
        return [self._encoding.encode_to_numpy(f" {text}", disallowed_special=()) for text in texts]


class PieceTokens:
    """A SentencePiece vocabulary that puts a space before each text."""

    def __init__(self, proto: bytes):
        self._model = model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.pieces = [b""] * model.vocab_size()
        for i in range(len(self.pieces)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.pieces[i] = bytes([int(piece[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i)):
                self.pieces[i] = piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        return [np.array(ids, np.int64) for ids in self._model.encode(texts, num_threads=1)]


@lru_cache(maxsize=4)
def _tokens(kind: type, model: bytes) -> tuple[ByteLevelTokens | PieceTokens, pa.Array]:
    tokens = kind(model)
    return tokens, pa.array(tokens.pieces, pa.binary())


def gallop(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """For each of the rising ``values``, the index of the first of the rising ``among`` that is not less.

    No value may exceed the last of ``among``. Every STRIDE-th value is found
    first; those behind it start at its place, go on in steps that double until
    they have passed their value, and then halve the last step.
    """
    if len(values) <= STRIDE:
        low = np.zeros(len(values), np.int64)
    else:
        low = np.repeat(gallop(values[::STRIDE], among), STRIDE)[: len(values)]
    step = np.ones(len(values), np.int64)
    ahead = np.flatnonzero(among[low] < values)
    high = low.copy()
    while len(ahead):
        low[ahead] = high[ahead] + 1
        high[ahead] = np.minimum(high[ahead] + step[ahead], len(among) - 1)
        step[ahead] *= 2
        ahead = ahead[among[high[ahead]] < values[ahead]]
    between = np.flatnonzero(low < high)
    while len(between):
        middle = (low[between] + high[between]) // 2
        less = among[middle] < values[between]
        low[between[less]] = middle[less] + 1
        high[between[~less]] = middle[~less]
        between = between[low[between] < high[between]]
    return high


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many of the rising offsets ``a``, and of ``b``, lie up to each offset that is in both. Both end alike."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    place = gallop(a, b)
    shared = np.flatnonzero(b[place] == a)
    return shared + 1, place[shared] + 1


def _linked(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> tuple[np.ndarray, ...]:
    """All (group, a id, b id, times): the distinct pairs of ids in each group, with their numbers.

    Repeats within a group are counted, not spelt out, so that a long run of
    few ids without common ends stays small.
    """
    sides = []
    for ids, cuts in ((a, a_cuts), (b, b_cuts)):
        group = np.repeat(np.arange(len(cuts)), np.diff(cuts, prepend=0))
        distinct, times = np.unique(group << 32 | ids, return_counts=True)
        group = distinct >> 32
        sides.append((distinct & 0xFFFFFFFF, times, np.bincount(group, minlength=len(cuts)), group))
    (a, a_times, _, group), (b, b_times, b_many, _) = sides
    partners = b_many[group]
    left = np.repeat(np.arange(len(a)), partners)
    nth = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners)
    right = (np.cumsum(b_many) - b_many)[group[left]] + nth
    return group[left], a[left], b[right], a_times[left] * b_times[right]


def _lists(values: pa.Array, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def _packed(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Consecutive runs of 64-bit numbers as binary values."""
    offsets = pa.py_buffer(np.concatenate([[0], np.cumsum(8 * counts)]).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets, pa.py_buffer(values)])


def _unpacked(column: pa.Array) -> np.ndarray:
    """The numbers of all values of a column in one array."""
    _, offsets, data = pa.concat_arrays([column]).buffers()
    bounds = np.frombuffer(offsets, np.int32)[: len(column) + 1]
    return np.frombuffer(data, np.int64, (bounds[-1] - bounds[0]) // 8, bounds[0]) if data else np.empty(0, np.int64)


def _groups_text(a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray, last: np.ndarray) -> pa.Array:
    """The decimal ids of all groups with the sign behind each: ``,`` in a side, ``|`` and ``;`` behind its sides.

    ``last`` marks the groups that end a text and have no sign behind them.
    """
    size = int(max(a.max(initial=0), b.max(initial=0))) + 1
    words = pa.array([f"{i}{sign}" for sign in (",", "|", ";", "") for i in range(size)], pa.string())
    codes = np.empty(len(a) + len(b), np.int64)
    a_codes, b_codes = a.copy(), b.copy()
    a_codes[a_cuts - 1] += size
    b_codes[b_cuts - 1] += np.where(last, 3, 2) * size
    a_group = np.repeat(np.arange(len(a_cuts)), np.diff(a_cuts, prepend=0))
    b_group = np.repeat(np.arange(len(b_cuts)), np.diff(b_cuts, prepend=0))
    codes[np.arange(len(a)) + np.concatenate([[0], b_cuts])[a_group]] = a_codes
    codes[np.arange(len(b)) + a_cuts[b_group]] = b_codes
    return words.take(pa.array(codes))


def _align(a_model: bytes, b_model: bytes, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    models = _tokens(ByteLevelTokens, a_model), _tokens(PieceTokens, b_model)
    for batch in slices(batches, most_bytes=SLICE_BYTES):
        texts = pc.fill_null(batch["text"], "")
        whole = pc.binary_join_element_wise(" ", texts, "").cast(pa.binary())
        fits = pc.not_equal(texts, "")
        sides = []
        for tokens, pieces in models:
            ids = tokens.encode(texts.to_pylist())
            counts = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.concatenate([np.empty(0, np.int64), *ids]).astype(np.int64, copy=False)
            fits = pc.and_(fits, pc.equal(pc.binary_join(_lists(pieces.take(pa.array(flat)), counts), b""), whole))
            sides.append((flat, counts, pc.binary_length(pieces).to_numpy()))
        kept = fits.to_numpy(zero_copy_only=False)
        (a, a_counts, a_sizes), (b, b_counts, b_sizes) = sides
        a, b = a[np.repeat(kept, a_counts)], b[np.repeat(kept, b_counts)]
        a_counts, b_counts = a_counts * kept, b_counts * kept
        a_cuts, b_cuts = common_ends(np.cumsum(a_sizes[a], dtype=np.int64), np.cumsum(b_sizes[b], dtype=np.int64))
        text = np.repeat(np.arange(len(batch)), a_counts)[a_cuts - 1]
        groups = np.bincount(text, minlength=len(batch))
        last = np.diff(text, append=-1) != 0
        links = np.diff(a_cuts, prepend=0) * np.diff(b_cuts, prepend=0)
        group, a_id, b_id, times = _linked(a, b, a_cuts, b_cuts)
        all_pairs = len(a_sizes) * len(b_sizes)
        pair, inverse = np.unique(text[group] * all_pairs + a_id * len(b_sizes) + b_id, return_inverse=True)
        of_text, pair = np.divmod(pair, all_pairs)
        pairs = np.bincount(of_text, minlength=len(batch))
        yield pa.record_batch(
            {
                "row": batch["row"],
                "id": batch["id"],
                "n_a": pa.array(a_counts),
                "n_b": pa.array(b_counts),
                "n_groups": pa.array(groups),
                "n_links": pa.array(np.bincount(text, links, len(batch)).astype(np.int64)),
                "groups": pc.binary_join(_lists(_groups_text(a, b, a_cuts, b_cuts, last), a_counts + b_counts), ""),
                "pairs": _packed((pair // len(b_sizes)) << 32 | pair % len(b_sizes), pairs),
                "times": _packed(np.bincount(inverse, times, len(pair)).astype(np.int64), pairs),
            }
        )


def align_tokens(
    docs: DataFrame, byte_level: bytes, pieces: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The aligned tokens of every row, under a byte-level BPE vocabulary (a) and a SentencePiece one (b).

    ``groups`` spells out the ids: ``a1,a2|b1;a3|b2,b3`` are two groups. ``n_a``
    and ``n_b`` count the tokens, ``n_groups`` the groups and ``n_links`` the
    linked tokens (every a with every b of its group). ``pairs`` has the
    distinct pairs of linked ids, as a * 2^32 + b, and ``times`` how often each
    occurs, both as packed 64-bit numbers. ``row`` tells rows with equal ids apart.

    Both tokenizers see the text behind one space. A text that is null or
    empty, or that does not come back from both as it was, has no tokens.
    Other columns are ignored.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        partial(_align, byte_level, pieces),
        f"row long, id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups string, "
        "pairs binary, times binary",
    )


def _pair_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many rows of a batch have each pair."""
    for batch in slices(batches, "pairs", SLICE_BYTES * 8):
        pairs, docs = np.unique(_unpacked(batch["pairs"]), return_counts=True)
        yield pa.record_batch({"pair": pairs, "docs": docs})


def _common_support(pairs: np.ndarray, docs: np.ndarray, best: np.ndarray, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's sums over the given pairs, and its other pairs."""
    for batch in slices(batches, "pairs"):
        counts = pc.binary_length(batch["pairs"]).to_numpy() // 8
        pair, times = _unpacked(batch["pairs"]), _unpacked(batch["times"])
        row = np.repeat(np.arange(len(batch)), counts)
        place = np.minimum(np.searchsorted(pairs, pair), max(0, len(pairs) - 1))
        known = pairs[place] == pair if len(pairs) else np.zeros(len(pair), bool)
        found, number = place[known], times[known]
        sums = [np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)]
        np.add.at(sums[0], row[known], number * best[found])
        np.add.at(sums[1], row[known], number * docs[found])
        others = np.bincount(row[~known], minlength=len(batch))
        yield pa.record_batch(
            {
                "row": batch["row"],
                "n_best": sums[0],
                "count_sum": sums[1],
                "pairs": _lists(pa.array(pair[~known]), others),
                "times": _lists(pa.array(times[~known]), others),
            }
        )


def with_support(aligned: DataFrame) -> DataFrame:
    """Replaces the pairs of aligned rows by how well the corpus supports their links.

    A pair of ids counts as many times as there are rows that link it.
    ``count_sum`` adds up these counts over all links of a row, and ``n_best``
    tells for how many links no other partner of their a id counts more.
    """
    aligned = saved(aligned, "aligned", ROW_GROUP_BYTES)
    by_a = Window.partitionBy(F.shiftright("pair", 32))
    counts = saved(
        aligned.select("pairs")
        .mapInArrow(_pair_counts, "pair long, docs long")
        .groupBy("pair")
        .agg(F.sum("docs").alias("docs"))
        .withColumn("best", (F.col("docs") == F.max("docs").over(by_a)).cast("long")),
        "pair-counts",
    )
    level = F.floor(4 * F.log2("docs"))
    least, room = None, COMMON_PAIRS
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["level"]
    common = counts.where(level >= least if least is not None else F.lit(False)).toArrow().sort_by("pair")
    columns = [common[c].to_numpy() for c in ("pair", "docs", "best")]
    sums = saved(
        aligned.select("row", "pairs", "times").mapInArrow(
            partial(_common_support, *columns), "row long, n_best long, count_sum long, pairs array<long>, times array<long>"
        ),
        "common-support",
    )
    others = (
        sums.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
        .select("row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
        .join(counts, "pair")
        .groupBy("row")
        .agg(F.sum(F.col("times") * F.col("best")).alias("more_best"), F.sum(F.col("times") * F.col("docs")).alias("more_count"))
    )
    return (
        aligned.drop("pairs", "times")
        .join(sums.drop("pairs", "times"), "row")
        .join(others, "row", "left")
        .withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
        .withColumn("count_sum", F.col("count_sum") + F.coalesce("more_count", F.lit(0)))
        .drop("row", "more_best", "more_count")
    )


def tokenizer_file(name: str) -> bytes:
    """A file of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of every document align under two tokenizers, with a digest of the groups."""
    aligned = align_tokens(
        read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_support(aligned.withColumn("groups", digest)).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256")
    )
