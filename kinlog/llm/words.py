"""White-space words of Arrow text batches: distinct words, their positions and 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """``(words, index, starts)`` of a batch of texts; a null text has no words.

    ``words`` holds each distinct word once, ``index`` the word at every position of all texts in
    order, and text ``i`` owns positions ``starts[i]`` to ``starts[i + 1]``. Words are split at ASCII
    white space only.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    bounds, flat = np.asarray(lists.offsets), lists.values
    filled = pc.greater(pc.binary_length(flat), 0)  # white space at an end of a text splits off an empty string
    before = np.concatenate([[0], np.cumsum(np.asarray(filled))])
    coded = flat.filter(filled).dictionary_encode()
    return coded.dictionary, np.asarray(coded.indices), before[bounds]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z taken as a-z, and the texts' first positions."""
    words, index, starts = distinct_words(pc.ascii_lower(pc.fill_null(texts, "")))
    if not len(words):
        return np.zeros(0, np.uint64), starts
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)[index], starts


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes, so that sums and products of them behave like fresh ones."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` words from each position of one text; empty if it has fewer."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total = mix(total + hashes[k : k + size])
    return total


def slices(batch: pa.RecordBatch, column: str = "text", *more: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts, in all columns named, have about ``most`` bytes, to bound memory."""
    sizes = sum(np.asarray(pc.fill_null(pc.binary_length(batch.column(c)), 0), np.int64) for c in (column, *more))
    run = np.cumsum(sizes) // most
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1), len(sizes)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)
