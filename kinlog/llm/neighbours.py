"""Nearest neighbours of many vectors: lists around centroids, scanned dimension by dimension.

Vectors lie in lists by their nearest centroid, and a query looks into the lists nearest to it. There the rotated
vectors are read in blocks of columns. After each block the distance so far tells, by a hypothesis test, which
vectors can hardly be among the nearest any more; only the others are read on. What is left is compared by its
exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinlog.llm.words import mix
from kinlog.session import materialize

SAMPLE = 16_384  # vectors that centroids are fitted on
FOUND = 0.98  # share of a sample's nearest neighbours that must lie in the lists looked into

_LIST = 4_096  # vectors to a list, about, as long as there are at most _LISTS lists
_LISTS = 1_024
_PART = 20_000  # larger lists are dealt out to several tasks
_COLUMNS = 16  # to a block
_DOUBT = 2.1  # standard errors by which a partial distance must miss to end a candidate


def _usable(vectors: pa.Array, ids: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of vectors of ``size`` finite numbers, not all 0, that have an id."""
    right = pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False)
    rows = np.flatnonzero(np.asarray(pc.and_(right, ids.is_valid())))
    flat = vectors.take(pa.array(rows)).flatten()
    values = np.asarray(flat.cast("double").fill_null(np.nan)).reshape(-1, size)
    good = np.isfinite(values).all(axis=1) & values.any(axis=1)
    return rows[good], values[good]


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``x`` to each of ``y``."""
    return (x**2).sum(axis=1)[:, None] - 2 * x @ y.T + (y**2).sum(axis=1)


@dataclass
class Lists:
    """Centroids, the parts that each list is dealt out to, and how many lists a query looks into."""

    centroids: np.ndarray
    parts: np.ndarray
    probes: int

    @property
    def size(self) -> int:
        return self.centroids.shape[1]


def fit_lists(sample: np.ndarray, rows: int, k: int, seed: int = 7) -> Lists:
    """Centroids by k-means on ``sample``, which stands for ``rows`` vectors.

    The number of lists to look into is measured: the nearest ``k`` of some sample vectors, found by comparing all,
    must lie in so many lists to the share FOUND.
    """
    random = np.random.default_rng(seed)
    count = int(np.clip(rows // _LIST, 1, min(_LISTS, max(len(sample) // 8, 1))))
    centroids = sample[random.choice(len(sample), count, replace=False)]
    for _ in range(10):
        near = _squares(sample, centroids).argmin(axis=1)
        filled = np.bincount(near, minlength=count)
        order = np.argsort(near, kind="stable")
        kept = filled > 0
        centroids = centroids.copy()
        centroids[kept] = np.add.reduceat(sample[order], (np.cumsum(filled) - filled)[kept]) / filled[kept, None]
    near = _squares(sample, centroids).argmin(axis=1)
    asked = sample[:256]
    others = _squares(asked, sample)
    others[np.arange(len(asked)), np.arange(len(asked))] = np.inf
    nearest = np.argsort(others, axis=1)[:, : min(k, len(sample) - 1)]
    place = np.argsort(np.argsort(_squares(asked, centroids), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(place, near[nearest], axis=1).ravel())
    probes = int(needed[int(np.ceil(FOUND * len(needed))) - 1]) + 1 if len(needed) else 1
    parts = np.ceil(np.bincount(near, minlength=count) / len(sample) * rows / _PART)
    return Lists(centroids, np.maximum(parts, 1).astype(np.int64), probes)


class Columns:
    """Vectors of one list, rotated and stored as blocks of columns."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        size = vectors.shape[1]
        # A random rotation spreads every difference evenly over the columns, so that the first ones speak for all.
        self.rotation = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]
        turned = self.vectors @ self.rotation
        self.blocks = [np.ascontiguousarray(turned[:, a : a + _COLUMNS]) for a in range(0, size, _COLUMNS)]

    def nearest(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` vectors nearest to ``query``, without those of the id ``own``."""
        size, turned = len(query), query @ self.rotation
        rounding = 1e-9 * (query @ query)
        ids, squares, limit = np.zeros(0, np.int64), np.zeros(0), np.inf
        first = 0
        while first < len(self.ids):
            last = min(max(4 * first, 256), first + 8_192, len(self.ids))  # few at first, to get a limit soon
            rows, partial, seen = np.arange(first, last), np.zeros(last - first), 0
            for block in self.blocks:
                away = block[rows] - turned[seen : seen + block.shape[1]]
                partial += np.einsum("ij,ij->i", away, away)
                seen += block.shape[1]
                likely = 1.0 if seen == size else min(seen / size * (1 + _DOUBT / np.sqrt(seen)) ** 2, 1.0)
                near = partial <= limit * likely * (1 + 1e-9) + rounding
                rows, partial = rows[near], partial[near]
            rows = rows[self.ids[rows] != own]
            ids = np.concatenate([ids, self.ids[rows]])
            squares = np.concatenate([squares, ((self.vectors[rows] - query) ** 2).sum(axis=1)])
            best = np.lexsort([ids, squares])[:k]
            ids, squares = ids[best], squares[best]
            limit = squares[-1] if len(squares) == k else np.inf
            first = last
        return ids, np.sqrt(squares)


_PLACED = "list int, part int, asks boolean, vec_id long, vector array<double>"


def _place(vectors: DataFrame, lists: Lists, asks: bool, probes: int) -> DataFrame:
    """Each vector under its list and part; queries under all parts of the ``probes`` nearest lists."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = _usable(batch.column("vector"), batch.column("vec_id"), lists.size)
            ids = np.asarray(batch.column("vec_id").take(pa.array(rows)), np.int64)
            order = np.argsort(_squares(values, lists.centroids), axis=1, kind="stable")[:, : probes if asks else 1]
            row, near = np.repeat(np.arange(len(rows)), order.shape[1]), order.ravel()
            if asks:
                times = lists.parts[near]
                row, near = np.repeat(row, times), np.repeat(near, times)
                part = np.arange(len(near)) - np.repeat(np.cumsum(times) - times, times)
            else:
                part = (mix(ids.view(np.uint64)) % lists.parts[near].astype(np.uint64)).astype(np.int64)
            for a in range(0, len(row), 10_000):
                some = slice(a, a + 10_000)
                flat = values[row[some]]
                vector = pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * lists.size, pa.int32()), pa.array(flat.ravel()))
                columns = [pa.array(near[some], pa.int32()), pa.array(part[some], pa.int32()), pa.array(np.full(len(flat), asks)), pa.array(ids[row[some]]), vector]
                yield pa.RecordBatch.from_arrays(columns, ["list", "part", "asks", "vec_id", "vector"])

    return vectors.mapInArrow(run, _PLACED)


def _scan(k: int):
    """Answer the queries of each part. A part's vectors come first and are held; queries only pass through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key, columns = [], None, None
        for batch in batches:
            place = np.stack([np.asarray(batch.column(c).cast("int32")) for c in ("list", "part", "asks")])
            ids = np.asarray(batch.column("vec_id"))
            values = np.asarray(batch.column("vector").flatten()).reshape(len(ids), -1)
            edges = [0, *(np.flatnonzero(np.diff(place, axis=1).any(axis=0)) + 1), len(ids)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                here, asks = tuple(place[:2, a]), place[2, a]
                if here != key:
                    held, key, columns = [], here, None
                if not asks:
                    held.append((ids[a:b], values[a:b]))
                elif held:
                    columns = columns or Columns(*map(np.concatenate, zip(*held)))
                    found = [columns.nearest(i, v, k) for i, v in zip(ids[a:b], values[a:b])]
                    times = [len(x) for x, _ in found]
                    near, score = (np.concatenate(x) for x in zip(*found))
                    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids[a:b], times)), pa.array(near), pa.array(score)], ["query_id", "vec_id", "score"])

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` vectors found nearest to each query.

    Both tables have ``vec_id`` and ``vector``. The score is the Euclidean distance, ties go to the smaller id, and
    a query never finds rows of its own id. Rows without id, and vectors that are null, zero, of an unusual length
    or hold anything but finite numbers, take no part. If a query id is repeated, its smallest vector counts. A query
    whose lists hold fewer than ``k`` vectors is asked again over all lists, so it finds as many as there are.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "vector")
    queries = queries.select(F.col("vec_id").cast("long"), "vector").where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    lengths = vectors.where("vec_id is not null and size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
    usual = lengths.orderBy(F.desc("count"), "size").first()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if usual is None:
        return empty
    size, rows = usual
    picked = vectors.where((F.size("vector") == size) & (F.pmod(F.xxhash64("vec_id"), F.lit(rows)) < SAMPLE)).limit(2 * SAMPLE).toArrow().combine_chunks()
    if not picked.num_rows:
        picked = vectors.where(F.size("vector") == size).limit(SAMPLE).toArrow().combine_chunks()
    _, sample = _usable(pa.concat_arrays(picked["vector"].chunks), pa.concat_arrays(picked["vec_id"].chunks), size)
    if not len(sample):
        return empty
    lists = fit_lists(sample, rows, k)

    def search(asked: DataFrame, probes: int) -> DataFrame:
        placed = _place(vectors, lists, False, 1).union(_place(asked, lists, True, probes))
        placed = placed.repartition("list", "part").sortWithinPartitions("list", "part", "asks")
        found = placed.mapInArrow(_scan(k), "query_id long, vec_id long, score double")
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    every = len(lists.centroids)
    if lists.probes == every:
        return search(queries, every)
    found = materialize(search(queries, lists.probes))
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    rest = materialize(queries.join(full, "vec_id", "left_anti"))
    return found if rest.isEmpty() else found.join(full.toDF("query_id"), "query_id", "left_semi").union(search(rest, every))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten vectors nearest to every hundredth one of ``embeddings``."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
