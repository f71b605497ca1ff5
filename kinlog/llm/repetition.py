"""Repetition inside texts: how many of a text's characters lie in repeated n-grams and repeated lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlog.llm.words import distinct_words, mix, slices

# The largest share of a text's characters that repeated n-grams of each length, or repeated lines, may
# cover. A line is made of n-grams, so no limit is below that of lines.
NGRAM_LIMITS = {5: 0.25, 6: 0.24, 7: 0.23, 8: 0.22, 9: 0.21, 10: 0.20}
LINE_LIMIT = 0.20

_WHITE = " \t\n\v\f\r"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of ``size`` words lie in the ``n`` words from any of these starts."""
    edges = np.zeros(size + 1, np.int64)
    edges[starts] += 1
    edges[starts + n] -= 1
    return np.cumsum(edges[:-1]) > 0


def _ngrams(words: np.ndarray, sizes: range) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, which n-grams occur more than once and which of those occurred before.

    The hash of n words rolls on to n + 1 words. Once no n-gram repeats, no longer one does.
    """
    rolled = words
    for n in range(2, sizes.stop):
        if len(rolled) < 2:
            return
        rolled = mix(rolled[:-1] * np.uint64(3) + words[n - 1 :])
        if n in sizes:
            order = np.argsort(rolled, kind="stable")
            same = rolled[order][1:] == rolled[order][:-1]
            if not same.any():
                return
            yield n, np.union1d(order[1:][same], order[:-1][same]), order[1:][same]


def _lines(text: str) -> tuple[int, int]:
    """Number of lines with a word that equal an earlier line, and their characters without white space."""
    seen, count, chars = set(), 0, 0
    for line in text.split("\n"):
        if line in seen:
            count += 1
            chars += len("".join(line.split()))
        elif line.strip(_WHITE):
            seen.add(line)
    return count, chars


def repetition(docs: DataFrame) -> DataFrame:
    """Counts and covered shares of every row's whole text; a null text counts as empty.

    * ``n_words``, ``word_chars`` (characters of words), ``n_symbols`` (any of ``#*$%&|<>``)
    * ``n_dup_lines``: lines with a word that equal an earlier line; ``line_share``: their characters
    * ``n_repeat_words``: words inside three-word windows that occur twice or more
    * ``ngram_shares``: for n from 5 to 10, the share of characters in n-grams that occurred before

    Shares are 0 for texts without words. Rows with one ``doc_id`` are measured each on its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text")
                words, index, starts = distinct_words(texts)
                chars = np.asarray(pc.utf8_length(words))[index]
                symbols = np.asarray(pc.count_substring_regex(words, r"[#*$%&|<>]"))[index]
                hashes = mix(index.astype(np.uint64) + np.uint64(1))
                rows = []
                for i, text in enumerate(texts.to_pylist()):
                    own = slice(starts[i], starts[i + 1])
                    size, total, repeated = own.stop - own.start, int(chars[own].sum()), 0
                    shares = dict.fromkeys(NGRAM_LIMITS, 0.0)
                    for n, often, again in _ngrams(hashes[own], range(3, 11)):
                        if n == 3:
                            repeated = int(_covered(often, n, size).sum())
                        elif n in shares:
                            shares[n] = float(chars[own][_covered(again, n, size)].sum() / total)
                    lines, line_chars = _lines(text or "")
                    rows.append((size, total, int(symbols[own].sum()), lines, repeated, min(1.0, line_chars / max(total, 1)), [*shares.values()]))
                columns = [pa.array(x, pa.int64()) for x in [*zip(*rows)][:5]]
                rest = [pa.array([r[5] for r in rows], pa.float64()), pa.array([r[6] for r in rows], pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns, *rest], ["doc_id", *_COUNTS, "line_share", "ngram_shares"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{c} bigint" for c in _COUNTS)
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {counts}, line_share double, ngram_shares array<double>")


def within_limits() -> Column:
    """Whether a measured text's repeated lines and n-grams cover no more than their limits."""
    shares = [F.col("ngram_shares")[i] <= limit for i, limit in enumerate(NGRAM_LIMITS.values())]
    ok = F.col("line_share") <= LINE_LIMIT
    for share in shares:
        ok = ok & share
    return ok


def repetition_report(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents to keep: at least 50 words, at most half of them in repeated windows, shares within limits."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = repetition(spark.read.parquet(f"{tables}/documents.parquet"))
    return measured.select("doc_id", *_COUNTS, failed.alias("base_failed"), (~failed & within_limits()).alias("kept"), "line_share", "ngram_shares")
