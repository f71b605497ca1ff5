"""Counting terms of Arrow text batches as numbers: short terms are packed, radix-sorted and counted by runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)  # A-Z only
_IN_TERM = ((_LOWER >= 97) & (_LOWER <= 122)) | (_BYTES >= 128)  # ASCII letters and every byte of other characters


def _radix_order(key: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Sort ``order`` by 64-bit keys, 16 bits at a time from the lowest; equal keys keep their order."""
    for shift in range(0, 64, 16):
        digit = (key[order] >> np.uint64(shift)).astype(np.uint16)
        if len(digit) and digit.min() != digit.max():
            order = order[np.argsort(digit, kind="stable")]  # numpy sorts 16-bit numbers by counting them
    return order


def _packed(data: np.ndarray, start: np.ndarray, length: np.ndarray, skip: int) -> np.ndarray:
    """Eight bytes of each term after the first ``skip`` as one number; shorter terms end in zeros."""
    word = np.zeros(len(start), np.uint64)
    for at in range(skip, skip + 8):
        byte = np.where(at < length, data[np.minimum(start + at, len(data) - 1)], 0)
        word = (word << np.uint64(8)) | byte.astype(np.uint64)
    return word


def _buckets(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Places of the terms of each length class, with the numbers that tell their terms apart."""
    for longest in (8, 16):
        at = np.flatnonzero((length <= longest) & (length > longest - 8))
        yield at, [_packed(data, start[at], length[at], skip) for skip in range(0, longest, 8)]
    at = np.flatnonzero(length > 16)
    at = at[np.argsort(length[at], kind="stable")]
    for same in np.split(at, np.flatnonzero(np.diff(length[at])) + 1):
        if len(same):
            size = length[same[0]]
            terms = data[start[same][:, None] + np.arange(size)].view(f"S{size}").ravel()
            yield same, [np.unique(terms, return_inverse=True)[1].astype(np.uint64)]


def _strings(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> pa.Array:
    ends = np.cumsum(length)
    taken = data[np.repeat(start - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)]
    bounds = np.concatenate([[0], ends]).astype(np.int32)
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(bounds.tobytes()), pa.py_buffer(taken.tobytes()))


def count_terms(texts: pa.Array, group: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Each term of each group of texts once: the term, its group, its occurrences and the texts that hold it.

    A term is a run of letters, as everything outside ASCII counts; A-Z are taken as a-z. ``texts`` has no nulls
    and ``group`` has a number for every text.
    """
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = np.concatenate([[False], _IN_TERM[data], [False]])
    cut = np.zeros(len(data) + 1, bool)  # a term never reaches into the next text
    cut[bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    length = np.flatnonzero(inside[:-1] & (~inside[1:] | cut)) - start
    text = np.searchsorted(bounds, start, side="right") - 1
    data = _LOWER[data]

    first, times, holding = [], [], []
    for at, keys in _buckets(data, start, length):
        if not len(at):
            continue
        keys = [group[text[at]].astype(np.uint64), *keys]
        order = np.arange(len(at))
        for key in reversed(keys):
            order = _radix_order(key, order)
        new = np.ones(len(at), bool)
        new[1:] = np.any([np.diff(key[order]) != 0 for key in keys], axis=0)
        runs = np.flatnonzero(new)
        new[1:] |= np.diff(text[at[order]]) != 0  # texts of a run are in order, so each one begins once
        first.append(at[order[runs]])
        times.append(np.diff(runs, append=len(at)))
        holding.append(np.add.reduceat(new, runs, dtype=np.int64))
    first, times, holding = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (first, times, holding))
    return _strings(data, start[first], length[first]), group[text[first]], times, holding
