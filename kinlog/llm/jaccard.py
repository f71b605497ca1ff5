"""Texts linked by the Jaccard similarity of their word shingles, found by a join of parity sketches.

A text's shingles are dealt into blocks by a hash, and each block is summed up by the XOR of its shingles'
hashes. A shingle that only one of two texts has changes one block at most, so the number of blocks that
differ is never above the number of shingles that differ. Similar texts differ in a known share of their
shingles, hence some of any larger number of blocks are equal: a join on blocks finds every similar pair.
Texts of like size use the same number of blocks. Each text offers only as many blocks as it must, the
rarest first, so that passages which many texts share bring few of them together. Pairs that meet must also
have parity sketches of their whole sets whose Hamming distance allows for similarity. These have 1024 bits,
and long texts, whose parities there are as good as random, have a wide one with a bit or more for each shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinlog.llm.components import components
from kinlog.llm.joins import join_ids
from kinlog.llm.words import mix, ngram_hashes, slices, word_hashes
from kinlog.session import materialize

SHINGLE = 5  # words
SIMILARITY = 80  # per cent

_COMMON = 1 << 22  # repeated shingles are counted under so many hash values
_SMALL = 64  # up to this size, each shingle is a block of its own
_SLICE = 2 << 20  # bytes of text that are worked on at once
_COUNTED = 32 << 20  # bytes of text among which repeated shingles are counted
_KNOWN = 1 << 20  # shingles, 8 MB, that are kept for the next pairs
_BITS = 1024
_PARITIES = [f"p{i}" for i in range(_BITS // 64)]  # parities of a whole text's shingles, 64 to a column
_SKETCH = [*_PARITIES, "wide"]


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles; a shorter text is one shingle, an empty one none."""
    hashes, starts = word_hashes(texts)
    for a, b in zip(starts[:-1], starts[1:]):
        yield np.unique(ngram_hashes(hashes[a:b], min(SHINGLE, b - a))) if b > a else np.zeros(0, np.uint64)


def _levels(docs: DataFrame) -> np.ndarray:
    """How common the shingles of each hash value are, as a power of two; 0 where no run of texts repeats one thrice.

    This only orders the blocks. Any order that all texts share gives the same links.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (texts for batch in batches for texts in slices(batch, most=_COUNTED)):
            seen = np.concatenate([x for part in slices(texts, most=_SLICE) for x in shingle_sets(part.column("text"))])
            seen.sort()
            found, times = np.unique(seen[2:][seen[2:] == seen[:-2]], return_counts=True)  # the third time and later ones
            yield pa.RecordBatch.from_arrays([pa.array((found >> np.uint64(42)).astype(np.int64)), pa.array(times + 2)], ["k", "n"])

    table = docs.select("text").mapInArrow(run, "k bigint, n bigint").groupBy("k").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(_COMMON, np.uint8)
    levels[np.asarray(table["k"])] = np.log2(np.asarray(table["n"]).astype(float)).astype(np.uint8)
    return levels


def _band(size: int) -> int:
    return max(0, int(np.ceil(np.log2(size / _SMALL))))


def block_keys(shingles: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Keys of the blocks that a text offers to the join: at least one is common to any two similar texts.

    Texts at the lower end of a size band also offer keys of the band below, where their smallest partners
    are. With at most two shingles to a block, over two fifths of the blocks hold one, and a quarter can
    differ; a text of over 64 shingles that fills fewer has odds below one in a billion.
    """
    size = len(shingles)
    if not size:
        return shingles
    most = size * (100 - SIMILARITY) // SIMILARITY  # shingles that may differ
    keys = []
    for band in {_band(size), _band(-(-size * SIMILARITY // 100))}:
        sums, common = mix(shingles), levels[shingles >> np.uint64(42)]
        if band:
            blocks = (shingles % np.uint64(0.6 * _SMALL * 2**band)).astype(np.int64)
            order = np.argsort(blocks)
            starts = np.flatnonzero(np.diff(blocks[order], prepend=-1))
            sums = np.bitwise_xor.reduceat(sums[order], starts) + mix(blocks[order][starts].astype(np.uint64))
            common = np.minimum.reduceat(common[order], starts)
        sums = mix(sums + np.uint64(band))
        keys.append(sums[np.lexsort((sums, common))[: most + 1]] if len(sums) > most + 1 else sums)
    return np.concatenate(keys)


def _parities(shingles: np.ndarray, bits: int) -> np.ndarray:
    """Whether each of ``bits`` (a power of two) classes of shingles has an odd number of them, 64 classes to a number."""
    counts = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _wide(shingles: np.ndarray) -> np.ndarray:
    """Parities with at least one bit for each shingle; none for sets that the columns suffice for."""
    size = len(shingles)
    return _parities(shingles, 1 << (size - 1).bit_length()) if size > _BITS else np.zeros(0, np.int64)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), pa.array(np.concatenate(rows)))


def _sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, two digests of the whole set, its parity sketches, and ``keys``."""
    levels = docs.sparkSession.sparkContext.broadcast(_levels(docs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=_SLICE):
                sets = [*shingle_sets(part.column("text"))]
                sums = [np.array([f(mix(s)) for s in sets], np.uint64).view(np.int64) for f in (np.sum, np.bitwise_xor.reduce)]
                keys = [block_keys(s, levels.value).view(np.int64) for s in sets]
                sketch = np.array([_parities(s, _BITS) for s in sets])
                lists = [_lists([_wide(s) for s in sets]), _lists(keys)]
                columns = [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums), *map(pa.array, sketch.T), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "total", "parity", *_SKETCH, "keys"])

    schema = f"doc_id bigint, n_shingles bigint, total bigint, parity bigint, {', '.join(f'{p} bigint' for p in _PARITIES)}, wide array<bigint>, keys array<bigint>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _near(one: str, other: str) -> Column:
    """Whether sizes and sketches of two rows allow for similarity."""
    sizes = [F.col(f"{x}.n_shingles") for x in (one, other)]
    differ = sum((F.bit_count(F.col(f"{one}.{p}").bitwiseXOR(F.col(f"{other}.{p}"))) for p in _PARITIES), F.lit(0))
    return (100 * F.least(*sizes) >= SIMILARITY * F.greatest(*sizes)) & ((100 + SIMILARITY) * differ <= (100 - SIMILARITY) * sum(sizes))


def _near_in_full(one: str, other: str) -> Column:
    """Whether the wide sketches, too, allow two rows that are ``_near`` to be similar.

    Such rows differ little in size, so one sketch has twice the other's bits at most. Its halves are then laid on each other.
    """
    x, y = F.col(f"{one}.wide"), F.col(f"{other}.wide")
    differing = lambda p, q: p.bitwiseXOR(q)
    halved = lambda p, n: F.when(F.size(p) > n, F.zip_with(F.slice(p, 1, n), F.slice(p, n + 1, n), differing)).otherwise(p)
    bits = F.zip_with(halved(x, F.size(y)), halved(y, F.size(x)), lambda p, q: F.bit_count(differing(p, q)))
    differ = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    return (100 + SIMILARITY) * differ <= (100 - SIMILARITY) * (F.col(f"{one}.n_shingles") + F.col(f"{other}.n_shingles"))


def _one_per_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep one of the rows with one ``doc_id``, and all without. ``ids`` has the ``doc_id`` of every row.

    Only rows whose id is repeated are shuffled.
    """
    repeated = materialize(ids.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs
    return join_ids(docs, repeated, "left_anti").unionByName(join_ids(docs, repeated, "left_semi").dropDuplicates(["doc_id"]))


def _side_by_side(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``a``, ``b``, ``text_a`` and ``text_b`` of every pair.

    The pairs go to the texts of ``a``. What is shuffled is one text for each pair, and each text of ``b`` once.
    """
    first = join_ids(texts, pairs.select(F.col("a").alias("doc_id"), "b")).select(F.col("doc_id").alias("a"), "b", F.col("text").alias("text_a"))
    other = join_ids(texts, pairs.select(F.col("b").alias("doc_id")).distinct(), "left_semi").select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return first.join(other, "b").select("a", "b", "text_a", "text_b")


def keep_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``a`` and ``b`` of the rows whose ``text_a`` and ``text_b`` are similar, by their whole sets of shingles.

    Takes a few rows at a time, as a batch may hold many long texts.
    """
    known: dict[int, np.ndarray] = {}
    for part in (part for batch in batches for part in slices(batch, "text_a", "text_b", most=_SLICE)):
        ids, keep = [part.column(c).to_pylist() for c in "ab"], []
        for side, column in zip(ids, ("text_a", "text_b")):
            new = {x: i for i, x in enumerate(side) if x not in known}
            known.update(zip(new, shingle_sets(part.column(column).take(pa.array(new.values(), pa.int64())))))
        for a, b in zip(*ids):
            both = len(np.intersect1d(known[a], known[b], assume_unique=True))
            keep.append(100 * both >= SIMILARITY * (len(known[a]) + len(known[b]) - both))
        yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
        if sum(map(len, known.values())) > _KNOWN:
            known.clear()


def _similar(pairs: DataFrame, sketched: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are similar."""
    pairs = pairs.join(sketched.toDF("a", "x"), "a").join(sketched.toDF("b", "y"), "b").where(_near("x", "y")).where(_near_in_full("x", "y")).select("a", "b")
    pairs = materialize(pairs)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = materialize(join_ids(docs.select(F.col("doc_id").cast("long"), "text"), ids))
    return _side_by_side(pairs, _one_per_id(texts, texts)).mapInArrow(keep_similar, "a bigint, b bigint")


def link_similar(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row.

    Two texts are linked if at least 80 per cent of the distinct shingles of either are in both;
    ``component_id`` is the smallest ``doc_id`` that links reach. Rows with one ``doc_id`` are one
    document. A text without words, and a row without ``doc_id``, is linked with nothing.
    """
    sketches = materialize(_sketches(docs))
    filled = sketches.where("n_shingles > 0 and doc_id is not null")
    # Texts with equal sets are one class; only its smallest document takes part in the join.
    classes = materialize(filled.groupBy("total", "parity", "n_shingles").agg(F.min("doc_id").alias("class_id")))
    ones = join_ids(filled, classes.select(F.col("class_id").alias("doc_id")), "left_semi")
    same = Window.partitionBy("key")
    # Dealt out before the sums below are made up, so that only keys and ids are shuffled.
    keys = ones.select(F.explode("keys").alias("key"), "doc_id").repartition("key")
    # A passage that several texts share gives them many equal blocks. Blocks with the same texts are told by two sums
    # of hashes, and one of them is enough. (Sums of 32-bit numbers have room for two billion texts.)
    digest = F.xxhash64("doc_id")
    halves = [F.sum(x.bitwiseAND(F.lit(0xFFFFFFFF))).over(same) for x in (digest, F.shiftright(digest, 32))]
    met = keys.select("doc_id", F.min("doc_id").over(same).alias("hub_id"), F.max("doc_id").over(same).alias("last"), *(h.alias(f"h{i}") for i, h in enumerate(halves)))
    shared = materialize(met.where("hub_id != last").select(F.xxhash64("h0", "h1", "hub_id", "last").alias("key"), "doc_id", "hub_id").distinct())
    sketch = F.struct("doc_id", "n_shingles", *_SKETCH)
    sketched = materialize(join_ids(ones, shared.select("doc_id").distinct(), "left_semi").select("doc_id", sketch.alias("own")).dropDuplicates(["doc_id"]))
    # First each text meets the smallest text of its blocks, which settles most of a large group of copies.
    # Then texts of one block meet only if no links join them yet, so nothing is missed.
    pairs = shared.where("doc_id != hub_id").select(F.col("doc_id").alias("a"), F.col("hub_id").alias("b")).distinct()
    links = materialize(_similar(pairs, sketched, docs))
    joined = components(links)
    placed = shared.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    placed = placed.select("*", F.min("component").over(same).alias("least"), F.max("component").over(same).alias("most"))
    # The whole sketch decides inside the join, so texts that are alike only in part make no pairs.
    apart = placed.where("least != most and doc_id != hub_id").select("key", "component", "doc_id").join(sketched.select("doc_id", "own.n_shingles", *(f"own.{p}" for p in _PARITIES)), "doc_id")
    meet = (F.col("x.key") == F.col("y.key")) & (F.col("x.component") < F.col("y.component")) & _near("x", "y")
    pairs = apart.alias("x").join(apart.alias("y"), meet).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct()
    more = materialize(_similar(pairs, sketched, docs))
    if not more.isEmpty():
        joined = components(links.union(more))
    joined = joined.select(F.col("node").alias("class_id"), "component")
    placed = classes.join(joined, "class_id", "left").select("total", "parity", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
    linked = sketches.drop("keys").join(placed, ["total", "parity", "n_shingles"], "left")
    return linked.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of similar texts, with all its columns.

    Of rows with one ``doc_id``, one stays. Rows without ``doc_id`` stay.
    """
    linked = materialize(link_similar(docs).select("doc_id", "component_id"))
    rest = join_ids(docs, linked.where("doc_id != component_id").select("doc_id").distinct(), "left_anti")
    return _one_per_id(rest, linked).select(docs.columns)


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return link_similar(spark.read.parquet(f"{tables}/documents.parquet"))
