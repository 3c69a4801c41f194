"""Word arrays of text columns, computed in Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at a time; one longer text forms a slice of its own.
SLICE_BYTES = 8 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES, rows: int = 1 << 14) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts fit ``limit`` bytes together."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False).astype(np.int64)
        start = total = 0
        for i, size in enumerate(sizes):
            if i > start and (total + size > limit or i - start >= rows):
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if batch.num_rows > start:
            yield batch.slice(start)


def text_slices(texts: pa.Array, rows: int, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a text column like :func:`slices`; an empty column is one slice."""
    if not len(texts):
        yield texts
    for part in slices([pa.record_batch([texts], ["text"])], "text", limit, rows):
        yield part.column(0)


def split_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of each text, split at ASCII white space.

    Returns the row number and the vocabulary code of every word, in text
    order, and the vocabulary. Null texts have no words. Only A-Z are
    lower-cased.
    """
    texts = pc.fill_null(texts, "")
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    rows, words = pc.list_parent_indices(parts), parts.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    rows = rows.filter(real).to_numpy(zero_copy_only=False)
    coded = words.filter(real).dictionary_encode()
    return rows, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Stable 64-bit hashes of words, as signed integers."""
    if not len(vocabulary):
        return np.empty(0, np.int64)
    return pd.util.hash_array(vocabulary.to_numpy(zero_copy_only=False), categorize=False).view(np.int64)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Well-spread unsigned 64-bit hashes of integers (splitmix64 finaliser)."""
    x = values.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(codes: np.ndarray, hashes: np.ndarray, rows: np.ndarray,
                   size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside one text, with their rows.

    A text of fewer words has one shingle of all its words."""
    n = len(codes)
    if not n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    word = mix(hashes)[codes]
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    lengths = np.diff(np.r_[starts, n])
    total = word.copy()
    left = np.repeat(starts + lengths, lengths) - np.arange(n)
    for k in range(1, size):
        total = total * np.uint64(0x100000001B3)
        inside = left > k
        total[inside] += word[np.flatnonzero(inside) + k]
    keep = (left >= size) | ((np.repeat(lengths, lengths) < size) & (left == np.repeat(lengths, lengths)))
    return mix(total[keep]), rows[keep]
