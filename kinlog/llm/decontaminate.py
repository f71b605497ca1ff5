"""Benchmark passages inside documents, found by fingerprints of windows as long as each passage.

Everything runs as Spark expressions. A window can only be similar to a passage if they share a shingle, so
windows are laid where a document's shingle also occurs in a passage, and only those get a fingerprint.
Fingerprints of one length that differ in few bits agree in at least one of a few blocks of bits, so a join
on blocks finds all of them. The shingles themselves then decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlog.session import materialize

SHINGLE = 5  # words
SIMILARITY = 0.8
RADIUS = 20  # bits of 64 in which fingerprints may differ; three bits to a block
_BROADCAST_ROWS = 200_000  # shingles of passages that may be sent to every task

_SPLIT = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words() -> Column:
    """Lower-case words of ``text``: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), _SPLIT), "")


def _shingles(words: str) -> Column:
    """A hash of the five words from each position; none for a shorter text."""
    of = ", ".join(f"{words}[i + {k}]" for k in range(SHINGLE))
    return F.expr(f"if(size({words}) < {SHINGLE}, array(), transform(sequence(0, size({words}) - {SHINGLE}), i -> xxhash64({of})))")


def _fingerprint(shingles: str) -> Column:
    """SimHash: each of 64 bits is the majority of that bit over all shingles, repeated ones included."""
    ones = f"aggregate({shingles}, 0, (n, h) -> n + cast(shiftrightunsigned(h, b) & 1 as int))"
    return F.expr(f"aggregate(sequence(0, 63), 0L, (f, b) -> f | shiftleft(if(2 * {ones} > size({shingles}), 1L, 0L), b))")


def _blocks(fingerprint: str) -> Column:
    """Numbered blocks of three bits, one more than may differ."""
    return F.expr(f"transform(sequence(0, {RADIUS}), k -> k * 8 + (shiftrightunsigned({fingerprint}, 3 * k) & 7))")


def _similarity(a: str, b: str) -> Column:
    """Weighted Jaccard similarity: a shingle weighs as often as it occurs."""
    times = lambda x: f"size(filter({x}, y -> y = h))"
    both = f"aggregate(array_intersect({a}, {b}), 0, (n, h) -> n + least({times(a)}, {times(b)}))"
    return F.expr(f"{both} / (size({a}) + size({b}) - {both})")


def find_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``start`` and ``similarity`` of passages found in documents.

    ``docs`` holds ``doc_id`` and ``text``, ``passages`` holds ``item_id`` and ``text``. There is one row for
    each document and passage with a window of at least 0.8 similarity: the best, and the first of equals;
    ``start`` counts words from 0. Rows with one ``doc_id`` are one document. Null and empty texts, and
    passages of under five words, match nothing.
    """
    items = passages.select("item_id", _words().alias("words")).distinct().select("item_id", F.size("words").alias("n_words"), _shingles("words").alias("item"))
    items = materialize(items.where("size(item) > 0").withColumn("item_print", _fingerprint("item")))
    known = materialize(items.select("item_id", "n_words", F.posexplode("item").alias("at", "shingle")).distinct())
    if known.count() <= _BROADCAST_ROWS:
        known = F.broadcast(known)

    texts = docs.where("doc_id is not null").select("doc_id", _words().alias("words"))
    # Where a passage would start, by each shingle that it shares with the document.
    places = texts.select("doc_id", F.posexplode(_shingles("words")).alias("pos", "shingle")).join(known, "shingle")
    places = materialize(places.select("doc_id", F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("start"), "n_words", "item_id").distinct())

    windows = places.select("doc_id", "start", "n_words").distinct().join(texts, "doc_id").select("doc_id", "start", "n_words", F.expr("slice(words, start + 1, n_words)").alias("part"))
    windows = windows.select("doc_id", "start", "n_words", _shingles("part").alias("window"))
    windows = materialize(windows.where("size(window) > 0").withColumn("window_print", _fingerprint("window")))

    # A window is only held against passages that it shares a shingle with.
    near = places.join(windows.select("doc_id", "start", "n_words", "window_print"), ["doc_id", "start", "n_words"])
    near = near.withColumn("block", F.explode(_blocks("window_print")))
    near = near.join(items.select("item_id", "n_words", "item_print", F.explode(_blocks("item_print")).alias("block")), ["item_id", "n_words", "block"])
    near = near.where(F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select("doc_id", "start", "n_words", "item_id").distinct()
    near = near.join(windows.select("doc_id", "start", "n_words", "window"), ["doc_id", "start", "n_words"]).join(items.select("item_id", "n_words", "item"), ["item_id", "n_words"])
    found = near.select("doc_id", "item_id", "start", _similarity("window", "item").alias("similarity")).where(F.col("similarity") >= SIMILARITY)
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", (-F.col("start")).alias("s"))).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.s")).alias("start"), "best.similarity")


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Leave out documents in which a passage is found; all columns stay."""
    found = materialize(find_passages(docs, passages).select("doc_id").distinct())
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents that hold a passage of the ``benchmark`` table, with the passage and its place."""
    return find_passages(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
