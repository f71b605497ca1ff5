"""An FM-index of a vocabulary: words are found by their ends, with one spelling error allowed further in."""

from __future__ import annotations

import numpy as np


def letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and each word's length."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64), np.array([*map(len, words)], np.int64)


class SuffixIndex:
    """The vocabulary as one text, each word closed by a delimiter of its own, searched from right to left.

    An interval of suffix ranks stands for all places where a pattern occurs. Putting a letter in front of the
    pattern takes two lookups in ``steps``, the sorted pairs of (letter before a suffix, rank of the suffix).
    """

    def __init__(self, words: list[str]):
        """``words`` are distinct and sorted by code points."""
        codes, lengths = letters(words)
        self.count = len(words)
        ends = np.cumsum(lengths + 1) - 1
        self.size = int(ends[-1]) + 1
        text = np.zeros(self.size, np.int64)
        inside = np.ones(self.size, bool)
        inside[ends] = False
        text[inside] = codes
        self.alphabet = np.unique(codes)
        # Suffixes are ranked by their first 1, 2, 4, ... symbols until all differ.
        rank = np.where(inside, text + self.count, 0)
        rank[ends] = np.arange(self.count)
        reach = 1
        while True:
            following = rank[np.minimum(np.arange(self.size) + reach, self.size - 1)]
            key = rank * (rank.max() + 1) + following
            order = np.argsort(key, kind="stable")
            rank = np.empty(self.size, np.int64)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
            reach *= 2
            if rank.max() == self.size - 1:
                break
        before = np.concatenate([[0], text[:-1]])[order]  # 0 in front of a whole word
        self.steps = np.sort(before * self.size + np.arange(self.size))

    def extend(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns with ``letter`` put in front; letter 0 leaves whole words, by their place in the vocabulary."""
        return np.searchsorted(self.steps, letter * self.size + low), np.searchsorted(self.steps, letter * self.size + high)

    def one_error(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (place in ``words``, place in the vocabulary) of words that differ by one letter put in, left out or replaced.

        The last ``exact`` letters of each word must match; the error is anywhere before them. A pair may come twice.
        """
        codes, lengths = letters(words)
        begin = np.cumsum(lengths) - lengths
        word, left = np.arange(len(words)), lengths.copy()  # ``left`` letters are still to be matched
        low, high = np.zeros(len(words), np.int64), np.full(len(words), self.count)
        failed = []

        def match(word, left, low, high, going):
            """Match one more letter where ``going`` is true; dead ends are left out."""
            at = np.flatnonzero(going)
            low[at], high[at] = self.extend(codes[begin[word[at]] + left[at] - 1], low[at], high[at])
            left[at] -= 1
            alive = low < high
            return word[alive], left[alive], low[alive], high[alive]

        while (going := lengths[word] - left < exact[word]).any():
            word, left, low, high = match(word, left, low, high, going)
        while len(word):
            some = left > 0
            failed.append((word[some], left[some] - 1, low[some], high[some]))  # the vocabulary lacks this letter
            own = np.where(some, codes[np.maximum(begin[word] + left - 1, 0)], 0)
            for letter in self.alphabet:
                a, b = self.extend(letter, low, high)
                more = a < b
                failed.append((word[more], left[more], a[more], b[more]))  # it has one more
                more &= some & (own != letter)
                failed.append((word[more], left[more] - 1, a[more], b[more]))  # it has another one
            word, left, low, high = match(word[some], left[some], low[some], high[some], np.ones(some.sum(), bool))
        if not failed:
            return word, word
        word, left, low, high = (np.concatenate(x) for x in zip(*failed))
        while (going := left > 0).any():
            word, left, low, high = match(word, left, low, high, going)
        low, high = self.extend(0, low, high)
        return word[low < high], low[low < high]
