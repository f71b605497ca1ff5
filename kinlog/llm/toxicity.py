"""Toxicity of texts by two Kneser-Ney language models, one of toxic and one of ordinary texts.

Both models count in how many labelled texts a word, or a pair of words, occurs, discount the counts, and
fall back on one shared distribution: how many different words precede a word in texts of either kind. The
discount is five standard errors of the count that chance would give a class. So an expression that three toxic
texts and no ordinary one hold already speaks for itself, while one that is rare on both sides only has the shared
fallback. A text's score compares the two log-likelihoods per word, over the whole text and over its most
suspicious window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlog.llm.joins import SENT
from kinlog.llm.words import mix, slices, word_hashes
from kinlog.session import materialize

TUNED = 100_000  # labelled texts, at most, that set the weights of the score

_ERRORS = 5  # standard errors that a count is discounted by
_PENALTY = 0.01  # on the squares of the weights
_WINDOW = 8  # words
_TOXIC = 0.3  # the score from which a text counts as toxic


def _discounted(counts: np.ndarray, share: np.ndarray) -> np.ndarray:
    """What is left of the counts per class; ``share`` is the part of all cases that a class has."""
    return np.maximum(counts - _ERRORS * np.sqrt(np.maximum(counts.sum(axis=0) * share[:, None], 0.25)), 0)


def _telling(share: np.ndarray) -> Column:
    """Whether anything is left of ``c0`` or ``c1``."""
    chance = [F.greatest((F.col("c0") + F.col("c1")) * float(s), F.lit(0.25)) for s in share]
    return (F.col("c0") > _ERRORS * F.sqrt(chance[0])) | (F.col("c1") > _ERRORS * F.sqrt(chance[1]))


def _pair_keys(words: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word with the next."""
    return mix(mix(words[:-1]) + words[1:])


def _find(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in a sorted table, or -1."""
    if not len(table):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, -1)


@dataclass
class Model:
    """Log-ratios of words and pairs by their 64-bit hashes; ``weights`` turn a text's two figures into a score.

    Only words and pairs with a discounted count above 0 are listed, as all others have the shared fallback alone.
    The last element of ``alone`` and ``after`` is for every other word.
    """

    words: np.ndarray  # sorted hashes
    alone: np.ndarray  # log-ratio of each word by itself
    after: np.ndarray  # what a word adds to that of the next one, if their pair isn't listed
    pairs: np.ndarray  # sorted hashes
    together: np.ndarray  # log-ratio of each pair's second word; one element more than ``pairs``
    weights: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text: 1, mean log-ratio of all words, largest mean of any window, whether there are words."""
        words, starts = word_hashes(texts)
        at = _find(self.words, words)
        ratio = self.alone[at]
        pair = np.flatnonzero((at[:-1] >= 0) & _inside(starts, len(words)))
        listed = _find(self.pairs, _pair_keys(words)[pair]) if len(pair) else pair
        ratio[pair + 1] = np.where(listed >= 0, self.together[listed], ratio[pair + 1] + self.after[at[pair]])
        total = np.concatenate([[0.0], np.cumsum(ratio, dtype=np.float64)])
        out = np.zeros((len(texts), 4))
        out[:, 0] = 1
        for i, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
            if b > a:
                n = min(_WINDOW, b - a)
                out[i, 1:] = (total[b] - total[a]) / (b - a), (total[a + n : b + 1] - total[a : b + 1 - n]).max() / n, 1
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ self.weights, -30, 30)))


def _inside(starts: np.ndarray, size: int) -> np.ndarray:
    """For each word but the last: whether the next one is in the same text."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    return text[1:] == text[:-1] if size else np.zeros(0, bool)


def _texts_with(keys: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places of the distinct keys, in how many texts of each class they occur, and the place and class of each such case."""
    distinct, first, index = np.unique(keys, return_index=True, return_inverse=True)
    size = max(len(distinct), 1)
    found = np.unique(text * size + index)
    kind = toxic[found // size]
    return first, np.stack([np.bincount(found[kind == c] % size, minlength=len(distinct)) for c in (0, 1)]), first[found % size], kind


def _batch(names: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64) if c.dtype != np.uint64 else c.view(np.int64)) for c in columns], names.split())


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word: texts of each class that hold it, and cases of a text with a pair that starts with it."""
    for batch in batches:
        for part in slices(batch):
            words, starts = word_hashes(part.column("text"))
            text, toxic = np.repeat(np.arange(part.num_rows), np.diff(starts)), np.asarray(part.column("toxic"))
            first, count, _, _ = _texts_with(words, text, toxic)
            pair = np.flatnonzero(_inside(starts, len(words)))
            _, _, left, kind = _texts_with(_pair_keys(words)[pair] if len(pair) else words[:0], text[pair], toxic)
            left = _find(words[first], words[pair[left]])
            yield _batch("k c0 c1 t0 t1", words[first], *count, *(np.bincount(left[kind == c], minlength=len(first)) for c in (0, 1)))


def _pair_counts(table: np.ndarray):
    """Per pair of listed words: texts of each class that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, starts = word_hashes(part.column("text"))
                text, at = np.repeat(np.arange(part.num_rows), np.diff(starts)), _find(table, words)
                pair = np.flatnonzero(_inside(starts, len(words)) & (at[:-1] >= 0) & (at[1:] >= 0))
                first, count, _, _ = _texts_with(at[pair] * len(table) + at[pair + 1], text[pair], np.asarray(part.column("toxic")))
                yield _batch("a b c0 c1", at[pair[first]], at[pair[first] + 1], *count)

    return run


def _neighbours(table: np.ndarray):
    """Distinct pairs in each slice of a word that isn't listed and one that is: the place of the second, the hash of the first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, starts = word_hashes(part.column("text"))
                at = _find(table, words)
                pair = np.flatnonzero(_inside(starts, len(words)) & (at[:-1] < 0) & (at[1:] >= 0))
                _, first = np.unique(_pair_keys(words)[pair] if len(pair) else words[:0], return_index=True)
                pair = pair[first]
                pair = pair[np.lexsort([words[pair], at[pair + 1]])]
                yield _batch("k n", at[pair + 1], words[pair])

    return run


def _fit_weights(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + _PENALTY * np.eye(len(w)), x.T @ (p - y) + _PENALTY * w)
    return w


def train(docs: DataFrame, labels: DataFrame, part: Column) -> Model:
    """Fit both models on labelled documents.

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; other rows are left out, and of repeated ids the
    largest counts). ``part`` is a condition on ``doc_id``: where it is true, a row's words are counted; up to
    TUNED of the other rows set the weights of the score. Without labels of both classes every text gets the share of
    toxic ones, or 0.
    """
    picked = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    picked = materialize(picked.withColumn("counted", part))
    texts = docs.select("doc_id", "text")
    if picked.count() <= SENT:
        labelled = texts.join(F.broadcast(picked), "doc_id")  # texts stay where they are, and are read again for every count
    else:
        labelled = materialize(texts.join(picked, "doc_id"))
    counted = labelled.where("counted").select("text", "toxic")
    sums = lambda *names: [F.sum(n).alias(n) for n in names]

    counts = materialize(counted.mapInArrow(_word_counts, "k long, c0 long, c1 long, t0 long, t1 long").groupBy("k").agg(*sums("c0", "c1", "t0", "t1")))
    *size, distinct = (x or 0 for x in counts.agg(*sums("c0", "c1"), F.count("*")).first())
    size = np.array(size, float)
    share = size / max(size.sum(), 1)
    listed = counts.where(_telling(share)).toArrow()
    table = np.asarray(listed["k"]).view(np.uint64)
    order = np.argsort(table)
    table = table[order]
    words, starting = (np.stack([np.asarray(listed[n], float)[order] for n in names]) for names in (("c0", "c1"), ("t0", "t1")))

    pairs = counted.mapInArrow(_pair_counts(table), "a long, b long, c0 long, c1 long").groupBy("a", "b").agg(*sums("c0", "c1"))
    pairs = materialize(pairs)
    # Listed words before a word are in its pairs, so only the others are looked for in the texts.
    others = counted.select("text").mapInArrow(_neighbours(table), "k long, n long").distinct()
    near = np.zeros(len(table))
    for found in (pairs.groupBy(F.col("b").alias("k")).count().toArrow(), others.groupBy("k").count().toArrow()):
        near[np.asarray(found["k"])] += np.asarray(found["count"])
    near = np.maximum(near, 1)
    # A word that isn't listed is rare, so it has about as many neighbours as texts. Every word also has an even share.
    shared = near / max(near.sum() + size.sum() - words.sum(), 1) + 1 / max(distinct, 1)

    kept = _discounted(words, share) / np.maximum(size, 1)[:, None]
    # Both classes fall back equally, so that a word which neither lists speaks for neither.
    left_over = np.full(2, 1 - kept.sum(axis=1).mean())
    single = kept + left_over[:, None] * shared

    pairs = pairs.where(_telling(share)).toArrow()
    a, b = np.asarray(pairs["a"]), np.asarray(pairs["b"])
    cases, followed = np.stack([np.asarray(pairs[n], float) for n in ("c0", "c1")]), starting + words + 1
    together = _discounted(cases, share) / followed[:, a]
    rest = 1 - np.stack([np.bincount(a, x, minlength=len(table)) for x in together])
    # Listed pairs fall back on their share in both kinds of texts, or a handful of cases would outweigh a whole text.
    together += rest[:, a] * (cases.sum(axis=0) / followed.sum(axis=0)[a])
    keys = mix(mix(table[a]) + table[b])
    order = np.argsort(keys)

    ratio = lambda x: np.log(x[1] / x[0])
    model = Model(table, np.append(ratio(single), ratio(left_over)), np.append(ratio(rest), 0), keys[order], np.append(ratio(together)[order], 0), np.zeros(4))
    shared_model = docs.sparkSession.sparkContext.broadcast(model)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = shared_model.value.features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *(pa.array(c) for c in x.T)], ["y", "a", "b", "c", "d"])

    tuned = picked.where("not counted").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TUNED)
    tuned = texts.join(F.broadcast(tuned), "doc_id").select("text", "toxic").mapInArrow(features, "y int, a double, b double, c double, d double")
    rows = tuned.limit(2 * TUNED).toArrow()  # a document may have several rows
    x, y = np.stack([np.asarray(rows[c]) for c in "abcd"], axis=1), np.asarray(rows["y"], float)
    order = np.lexsort([*x.T, y])  # sums don't depend on the order of tasks
    model.weights = _fit_weights(x[order], y[order])
    if not 0 < y.sum() < len(y) or not size.all():
        mean = np.clip(y.mean() if len(y) else 0, 1e-9, 1 - 1e-9)
        model.weights = np.array([np.log(mean / (1 - mean)), 0, 0, 0])
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; texts without words get the score of no evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(shared.value.score(part.column("text")))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def reject_toxic(docs: DataFrame, model: Model, threshold: float = _TOXIC) -> DataFrame:
    """Leave out rows whose text scores ``threshold`` or more; all columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(shared.value.score(part.column("text")) < threshold))

    return docs.mapInArrow(run, docs.schema)


def fold() -> Column:
    """0 to 3 by a checksum of ``doc_id``; fold 2 is never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4


def fitted(spark: SparkSession, docs: DataFrame, tables: str) -> Model:
    """The model for these documents by the ``labels`` table, without the held-out fold."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic").where(fold() != 2)
    return train(docs, labels, fold() != 3)


def toxicity_scores(spark: SparkSession, tables: str, threshold: float = _TOXIC) -> DataFrame:
    """Score every document, and mark those of the held-out fold."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    scored = score(docs, fitted(spark, docs, tables))
    return scored.select("doc_id", (fold() == 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
