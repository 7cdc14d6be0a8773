"""Encoding and decoding texts with a SentencePiece BPE model, in vectorised merge rounds.

All distinct words of a batch lie side by side in one array of symbols. In each
round every word finds its best mergeable pair, all words merge theirs at once,
and the array is compacted, until no pair remains.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.tables import read_table
from rollcall.llm.words import slices

SPACE = "▁"


class PieceModel:
    """The merge table of a BPE model with byte fallback.

    Symbols are numbered by the id of their piece; characters that are no piece
    come after the ids. The method rests on three properties, which are checked:
    no piece has a space mark after another character, every byte has a piece,
    and texts are not changed but for the leading space mark.
    """

    def __init__(self, proto: bytes):
        model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.size = model.vocab_size()
        self.bos, self.eos = model.bos_id(), model.eos_id()
        names = [model.id_to_piece(i) for i in range(self.size)]
        normal = [i for i in range(self.size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {names[i]: i for i in normal}
        if any(SPACE in name.lstrip(SPACE) or (name[:2] == SPACE * 2 and name.strip(SPACE)) for name in self.ids):
            raise ValueError("a piece of this model spans words")
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        if not all(model.is_byte(int(i)) for i in self.byte_ids) or model.encode(" a  ") != model.encode(f"{SPACE}a{SPACE * 2}"):
            raise ValueError("this model changes texts or lacks pieces for bytes")
        self.output = [b""] * self.size
        for i in normal:
            self.output[i] = names[i].replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.output[i] = bytes([b])
        order = sorted(normal, key=model.get_score, reverse=True)
        self.rank = np.zeros(self.size, np.int64)
        self.rank[order] = np.arange(len(order))
        self.char_ids = np.full(0x110000, -1, np.int64)
        for name, i in self.ids.items():
            if len(name) == 1:
                self.char_ids[ord(name)] = i
        unnamed = self.char_ids < 0
        self.char_ids[unnamed] = self.size + np.flatnonzero(unnamed)
        pairs = {}
        #: Pieces after whose making a better pair may arise; such merges go one by one.
        self.hasty = np.zeros(self.size, bool)
        for name, i in self.ids.items():
            for cut in range(1, len(name)):
                left, right = self._symbol(name[:cut]), self._symbol(name[cut:])
                if left is not None and right is not None:
                    pairs[left << 21 | right] = i
                    for part in (left, right):
                        if part < self.size and self.rank[part] > self.rank[i]:
                            self.hasty[part] = True
        self.pairs = np.array(sorted(pairs))
        self.made = np.array([pairs[p] for p in self.pairs.tolist()])

    def _symbol(self, text: str) -> int | None:
        return int(self.char_ids[ord(text)]) if len(text) == 1 else self.ids.get(text)

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the piece that each pair makes, or a number beyond all ranks."""
        pair = left << 21 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.rank[self.made[at]], self.size)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and the number of ids of each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols, word = self.char_ids[chars], np.repeat(np.arange(len(words)), lengths)
        by_rank = np.empty(self.size, np.int64)
        by_rank[self.rank[list(self.ids.values())]] = list(self.ids.values())
        done_symbols, done_words = [], []
        ranks = np.full(len(symbols), self.size)
        inner = word[1:] == word[:-1]
        ranks[:-1][inner] = self._merged(symbols[:-1][inner], symbols[1:][inner])
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            counts = np.diff(starts, append=len(word))
            best = np.minimum.reduceat(ranks, starts)
            open_words = np.repeat(best < self.size, counts)
            done_symbols.append(symbols[~open_words])
            done_words.append(word[~open_words])
            hit = (ranks == np.repeat(best, counts)) & open_words
            symbols, word, ranks, hit = symbols[open_words], word[open_words], ranks[open_words], hit[open_words]
            at = np.flatnonzero(hit)
            if not len(at):
                break
            # of overlapping hits every second one counts, from the left
            run = np.cumsum(np.diff(at, prepend=-2) != 1)
            nth = np.arange(len(at)) - np.searchsorted(run, run)
            made = by_rank[ranks[at]]
            first = np.diff(word[at], prepend=-1) != 0
            at, made = (x[np.where(self.hasty[made], first, nth % 2 == 0)] for x in (at, made))
            symbols[at] = made
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            symbols, word, ranks, changed = symbols[keep], word[keep], ranks[keep], changed[keep]
            changed[:-1] |= changed[1:]
            again = np.flatnonzero(changed)
            ranks[again] = self.size
            again = again[again < len(symbols) - 1]
            again = again[word[again] == word[again + 1]]
            ranks[again] = self._merged(symbols[again], symbols[again + 1])
        symbols, word = np.concatenate(done_symbols or [symbols]), np.concatenate(done_words or [word])
        order = np.argsort(word, kind="stable")
        return self._with_bytes(symbols[order], word[order], len(words))

    def _with_bytes(self, symbols: np.ndarray, word: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no piece by the pieces of their bytes."""
        strange = np.flatnonzero(symbols >= self.size)
        if len(strange):
            coded = [chr(c).encode() for c in (symbols[strange] - self.size).tolist()]
            times = np.ones(len(symbols), np.int64)
            times[strange] = [len(c) for c in coded]
            places = np.repeat(symbols >= self.size, times)
            symbols, word = np.repeat(symbols, times), np.repeat(word, times)
            symbols[places] = self.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
        return symbols, np.bincount(word, minlength=words)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, with begin and end ids; a null text counts as empty."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
        lists = pc.split_pattern(texts, " ")
        parts, offsets = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        blank = pc.equal(pc.binary_length(parts), 0).to_numpy(zero_copy_only=False)
        last = np.zeros(len(parts), bool)
        last[offsets[1:] - 1] = True
        # blank parts come from repeated spaces, which belong to the next word of the text
        ends = np.flatnonzero(~blank | last)
        spaces = np.diff(ends, prepend=-1)
        empty = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        coded = parts.take(pa.array(ends)).dictionary_encode()
        keys, codes = np.unique(spaces * (len(parts) + 1) + coded.indices.to_numpy(), return_inverse=True)
        distinct = coded.dictionary.to_pylist()
        words = [SPACE * (k // (len(parts) + 1)) + distinct[k % (len(parts) + 1)] for k in keys.tolist()]
        flat, lengths = self.encode_words(words)
        starts = np.cumsum(lengths) - lengths
        taken = lengths[codes]
        upto = np.cumsum(taken)
        ids = flat[np.arange(taken.sum()) + np.repeat(starts[codes] - upto + taken, taken)]
        cuts = np.concatenate([[0], upto])[np.searchsorted(ends, offsets)]
        return [
            np.concatenate([[self.bos], ids[a:b] if not none else ids[:0], [self.eos]]).astype("<u4")
            for a, b, none in zip(cuts, cuts[1:], empty, strict=False)
        ]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids that ``encode`` gave."""
        return b"".join([self.output[i] for i in ids.tolist()])[1:].decode()


@lru_cache(maxsize=2)
def _model(proto: bytes) -> PieceModel:
    return PieceModel(proto)


def _encode(proto: bytes, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        ids = [i.tobytes() for i in _model(proto).encode(batch["text"])]
        yield pa.record_batch({"id": batch["id"], "ids": pa.array(ids, pa.binary())})


def _decode(proto: bytes, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "ids"):
        texts = [_model(proto).decode(np.frombuffer(i.as_buffer(), "<u4")) for i in batch["ids"]]
        yield pa.record_batch({**{c: batch[c] for c in batch.schema.names}, "text": pa.array(texts, pa.string())})


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) for every row: all ids as unsigned 32-bit little-endian numbers, begin and end included.

    A null or empty text has the begin and end ids alone. Repeated rows and null
    ids are encoded like others; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(partial(_encode, model), f"id {id_type}, ids binary")


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """Adds the text of every row's ids, as ``encode_texts`` gave them."""
    id_type = encoded.schema["id"].dataType.simpleString()
    return encoded.mapInArrow(partial(_decode, model), f"id {id_type}, ids binary, text string")


def piece_model() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to."""
    model = piece_model()
    return decode_texts(encode_texts(read_table(spark, folder, "documents"), model), model).select(
        F.col("id").alias("doc_id"),
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
