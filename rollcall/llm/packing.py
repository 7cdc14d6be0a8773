"""Packing tokenised documents into training sequences of a fixed length.

Each partition keeps a fixed number of open sequences. What is left of a
document after its full sequences goes whole where it leaves the smallest gap.
When it fits nowhere, its head fills the fullest open sequence, which is then
emitted, and its tail is placed anew. What the partitions have left at their
ends is merged in a second, small step, so that almost no padding remains.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollcall.llm.tables import read_table, saved
from rollcall.llm.words import slices, split_words

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 32
END_ID = 1
WORDS_AT_ONCE = 500
#: The tokenizer's results take far more memory than the ids in them, so only so many texts are encoded at once.
TEXTS_AT_ONCE = 16
#: Larger slices repeat more words, each of which is encoded once.
SLICE_BYTES = 16 << 20
#: So many partitions leave their last, partly filled sequence to one merging task.
MERGED_PARTITIONS = 1024


class Piece(NamedTuple):
    """Consecutive token ids of one document; ``start`` counts its ids before them."""

    doc_id: object
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class Packer:
    """Open sequences of one partition. ``full`` collects those that are complete."""

    def __init__(self, size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES):
        self.size, self.most_open = size, most_open
        self.open: list[tuple[int, list[Piece]]] = []
        self.full: list[list[Piece]] = []

    def _fill(self, at: int, piece: Piece) -> None:
        gap, pieces = self.open[at]
        pieces.append(piece)
        self.open[at] = (gap - len(piece.ids), pieces)
        if not self.open[at][0]:
            self.full.append(self.open.pop(at)[1])

    def add(self, piece: Piece) -> None:
        while len(piece.ids) >= self.size:
            head, piece = piece.cut(self.size)
            self.full.append([head])
        while len(piece.ids):
            gaps = [gap for gap, _ in self.open]
            fitting = [gap for gap in gaps if gap >= len(piece.ids)]
            if fitting:
                return self._fill(gaps.index(min(fitting)), piece)
            if len(self.open) < self.most_open:
                self.open.append((self.size, []))
                return self._fill(len(self.open) - 1, piece)
            fullest = gaps.index(min(gaps))
            head, piece = piece.cut(gaps[fullest])
            self._fill(fullest, head)

    def close(self) -> list[Piece]:
        """Merge the open sequences into full ones; the pieces of the last, partly filled one."""
        rest, self.open, self.most_open = sorted(self.open, key=lambda s: s[0]), [], 1
        for _, pieces in rest:
            for piece in pieces:
                self.add(piece)
        return self.open[0][1] if self.open else []


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_str(definition)


def _encoded(tokenizer: Tokenizer, texts: list[str]) -> Iterator[np.ndarray]:
    """The ids of each text."""
    for i in range(0, len(texts), TEXTS_AT_ONCE):
        for found in tokenizer.encode_batch_fast(texts[i : i + TEXTS_AT_ONCE], add_special_tokens=False):
            yield np.array(found.ids, np.uint32)


def _word_ids(tokenizer: Tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in one array, and the number of ids of each word.

    Many words go to the tokenizer as one text, which takes half the time. A
    control character that no word holds, and whose id is therefore found
    nowhere else, marks where each word ends.
    """
    if not words:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    used = set("".join(words))
    mark = next(c for c in map(chr, [*range(1, 9), *range(14, 28), *range(0xE000, 0xF8FF)]) if c not in used)
    mark_ids = tokenizer.encode(mark, add_special_tokens=False).ids
    if len(mark_ids) == 1:
        texts = ["".join(f"{w} {mark} " for w in words[i : i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
        ids = np.concatenate(list(_encoded(tokenizer, texts)))
        marks = ids == mark_ids[0]
        return ids[~marks], np.diff(np.flatnonzero(marks), prepend=-1) - 1
    found = list(_encoded(tokenizer, words))
    return np.concatenate(found), np.array([len(i) for i in found])


def token_ids(tokenizer: Tokenizer, texts: pa.Array) -> list[np.ndarray]:
    """Each text's ids, for a tokenizer that drops white space and case: each distinct word is encoded once."""
    bounds, codes, distinct = split_words(texts)
    lowered = pc.if_else(pc.string_is_ascii(distinct), pc.ascii_lower(distinct), distinct).dictionary_encode()
    codes, distinct = lowered.indices.to_numpy()[codes], lowered.dictionary
    flat, lengths = _word_ids(tokenizer, distinct.to_pylist())
    starts = np.cumsum(lengths) - lengths
    taken = lengths[codes]
    ends = np.cumsum(taken)
    places = np.repeat(starts[codes] - ends + taken, taken)
    places += np.arange(len(places))
    ids = flat[places]
    cuts = np.concatenate([[0], ends])[bounds]
    return [ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]


def _batch(sequences: list[list[Piece]], first: int, complete: bool, id_type: pa.DataType) -> pa.RecordBatch:
    rows = [
        (p.doc_id, p.start, p.ids.astype("<u4").tobytes(), p.doc_tokens, first + k, offset)
        for k, pieces in enumerate(sequences)
        for p, offset in zip(pieces, np.cumsum([0, *[len(p.ids) for p in pieces]]).tolist(), strict=False)
    ]
    doc_id, start, ids, doc_tokens, sequence, offset = zip(*rows, strict=True) if rows else [()] * 6
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_id, id_type),
            "start": pa.array(start, pa.int64()),
            "ids": pa.array(ids, pa.binary()),
            "doc_tokens": pa.array(doc_tokens, pa.int64()),
            "sequence_id": pa.array(sequence, pa.int64()),
            "offset": pa.array(offset, pa.int64()),
            "complete": pa.array([complete] * len(rows), pa.bool_()),
        }
    )


def _packed(batches: Iterable[tuple[list[Piece], pa.DataType]], packer: Packer, first: int) -> Iterator[pa.RecordBatch]:
    id_type = None
    for pieces, id_type in batches:
        for piece in pieces:
            packer.add(piece)
        yield _batch(packer.full, first, True, id_type)
        first += len(packer.full)
        packer.full = []
    if id_type is not None:
        rest = packer.close()
        yield _batch(packer.full, first, True, id_type)
        yield _batch([rest], first + len(packer.full), False, id_type)


def _pack_texts(definition: str, size: int, most_open: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def documents():
        for batch in slices(batches, most_bytes=SLICE_BYTES):
            ids = [np.append(i, np.uint32(END_ID)) for i in token_ids(_tokenizer(definition), batch["text"])]
            yield [Piece(d, 0, i, len(i)) for d, i in zip(batch["doc_id"].to_pylist(), ids, strict=True)], batch["doc_id"].type

    yield from _packed(documents(), Packer(size, most_open), TaskContext.get().partitionId() << 32)


def _pack_rest(size: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def pieces():
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens")]
            yield [Piece(d, s, np.frombuffer(i, "<u4"), n) for d, s, i, n in zip(*columns, strict=True)], batch["doc_id"].type

    yield from _packed(pieces(), Packer(size, 1), (1 << 62) + (TaskContext.get().partitionId() << 32))


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    size: int = SEQUENCE_TOKENS,
    most_open: int = OPEN_SEQUENCES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of documents, each with its place in a sequence of at most ``size`` tokens.

    ``tokenizer`` is the definition (JSON) of one that drops white space and case. Every
    document is its ids and an end mark; a null text counts as empty and is the
    end mark alone. A piece has doc_id, start (the document's ids before it), ids
    (unsigned 32-bit, little-endian), doc_tokens, sequence_id and offset. All
    sequences are full but the last of each merging task. Repeated rows are
    packed as often as they occur; no rows give no pieces.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start long, ids binary, doc_tokens long, sequence_id long, offset long, complete boolean"
    packed = saved(texts.mapInArrow(partial(_pack_texts, tokenizer, size, most_open), schema), "packed")
    rest = packed.where("not complete")
    tasks = -(-rest.select("sequence_id").distinct().count() // MERGED_PARTITIONS)
    merged = saved(rest.repartition(max(1, tasks), "sequence_id").mapInArrow(partial(_pack_rest, size), schema), "merged")
    return packed.where("complete").union(merged).drop("complete")


def word_tokenizer() -> str:
    """The definition of the word tokenizer in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), word_tokenizer()).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
