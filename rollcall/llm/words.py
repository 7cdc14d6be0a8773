"""Splitting batches of texts into words, for operators that work in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def slices(
    batches: Iterable[pa.RecordBatch], text_col: str = "text", most_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``most_bytes`` of text at most, or one row.

    Python workers go on to other tasks, so unused memory is given back at the end:
    Arrow's own, and through the system's pool also that of NumPy and the tokenizers.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most_bytes
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(part)], strict=True):
            yield batch.slice(start, end - start)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of each text: bounds of each text's words, their codes, and the distinct words.

    Words are stretches without ASCII white space; a null text has none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], np.cumsum(filled)])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
    coded = words.filter(pa.array(filled)).dictionary_encode()
    return bounds, coded.indices.to_numpy(), coded.dictionary
