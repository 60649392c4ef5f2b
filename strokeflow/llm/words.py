"""Words of many texts as arrays of 64-bit hashes, for work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Text handled at a time; a longer document is handled alone.
BLOCK_BYTES = 2 << 20


def blocks(batches: Iterable[pa.RecordBatch], text: int = 1) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in groups of a few megabytes of their column ``text``."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy()) // BLOCK_BYTES
        for rows in np.split(np.arange(len(size)), np.flatnonzero(np.diff(size)) + 1):
            if len(rows):
                yield batch.slice(rows[0], len(rows))


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers (the finaliser of splitmix64)."""
    x = x + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in one array, and how many each text has (a null text has none)."""
    spaced = pc.replace_substring_regex(pc.fill_null(texts, "").cast(pa.large_string()), r"[\t-\r]", " ")
    parts = pc.split_pattern(spaced, " ")
    flat = parts.flatten()
    full = pc.not_equal(flat, "")
    upto = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    return flat.filter(full), np.diff(upto[parts.offsets.to_numpy() - parts.offsets[0].as_py()])


def hashed(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word."""
    coded = words.dictionary_encode()
    return pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)[coded.indices.to_numpy()]


def windows(hashes: np.ndarray, counts: np.ndarray, size: int, short: bool) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every ``size`` consecutive words of each text, and how many each text has.

    With ``short``, a text of fewer words, but not none, has one window.
    """
    pad = size - 1
    padded = np.zeros(len(hashes) + pad, np.uint64)
    padded[: len(hashes)] = mix(hashes)
    n = np.maximum(counts - pad, np.minimum(counts, 1) if short else 0)
    first = np.cumsum(counts) - counts
    at = np.arange(n.sum()) + np.repeat(first - (np.cumsum(n) - n), n)
    left = np.repeat(first + counts, n) - at  # words up to the end of the text
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        word = padded[at + k]
        out = out * np.uint64(0xD6E8FEB86659FD93) + (np.where(left > k, word, 0) if short else word)
    return mix(out), n
