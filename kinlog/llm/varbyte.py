"""Token-id files in byte-aligned variable-length coding with separate control bytes.

A file is a run of blocks, and a block holds whole documents in order:

    magic "FRV1", then as little-endian unsigned 32-bit integers: number of documents, number of
    distinct ids, and as two 64-bit ones: number of ids, bytes of data
    document ids (64-bit signed), one byte each that is 0 for a null id, ids of each document (32-bit)
    the distinct ids, the most frequent first (32-bit): an id's place is its rank
    control bytes: two bits for each rank, its number of bytes less one, the first in the lowest bits
    data: the ranks' bytes, the lowest first

and ends with a line feed. Frequent ids take one byte. Each block ranks its own ids, so blocks can be
written and read alone, and no count of the whole corpus has to be known first.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinlog.llm.binary_files import read_files, write_blocks
from kinlog.llm.bpe import SharedEncoder
from kinlog.llm.words import slices
from kinlog.session import materialize, run_dir

_HEAD = struct.Struct("<4sIIQQ")
# For each control byte, the bytes of its four ranks.
_SIZES = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1

_FILE = 16  # blocks of a file, each of about 8 MB of text, so that a file can be read back as one row


def pack(doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One block of documents with these ids."""
    distinct, index, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(distinct), np.uint32)
    rank[order] = np.arange(len(distinct), dtype=np.uint32)
    ranks = rank[index]
    sizes = 1 + (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]]
    codes = np.zeros(-len(ids) % 4 + len(ids), np.uint8)
    codes[: len(ids)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return b"".join([
        _HEAD.pack(b"FRV1", len(doc_ids), len(distinct), len(ids), len(data)),
        np.array([x or 0 for x in doc_ids], "<i8").tobytes(),
        np.array([x is not None for x in doc_ids], np.uint8).tobytes(),
        np.asarray(lengths, "<u4").tobytes(), distinct[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes(),
    ])


def unpack(content: bytes | memoryview) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """``(doc_ids, lengths, ids)`` of each block of a file."""
    at = 0
    while at < len(content):
        magic, docs, distinct, total, size = _HEAD.unpack_from(content, at)
        if magic != b"FRV1":
            raise ValueError(f"no block starts at byte {at}")
        at += _HEAD.size
        parts = []
        for kind, n in (("<i8", docs), ("u1", docs), ("<u4", docs), ("<u4", distinct), ("u1", -(-total // 4)), ("u1", size)):
            parts.append(np.frombuffer(content, kind, n, at))
            at += parts[-1].nbytes
        keys, known, lengths, table, control, data = parts
        sizes = _SIZES[control].reshape(-1)[:total]
        starts = np.cumsum(sizes, dtype=np.int64) - sizes
        ranks = data[starts].astype(np.uint32)
        for k in (1, 2, 3):
            more = np.flatnonzero(sizes > k)
            if len(more):
                ranks[more] |= data[starts[more] + k].astype(np.uint32) << np.uint32(8 * k)
        yield [int(x) if y else None for x, y in zip(keys, known)], lengths, table[ranks]
        at += 1  # the line feed


def write_ids(docs: DataFrame, path: str, end: int | None = None, tokenizer: str | None = None) -> None:
    """Encode every document and write its ids below ``path`` in ascending order of ``doc_id``.

    ``end`` is an id added to each document. File names sort as the documents do. Null ids come first;
    rows with one ``doc_id`` are ordered by a hash of their text. A null or empty text has only the end id.
    """
    shared = SharedEncoder(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids, starts = shared.get().encode(part.column("text"))
                if end is not None:
                    ids, starts = np.insert(ids, starts[1:], end), starts + np.arange(len(starts))
                yield pa.RecordBatch.from_arrays([pa.array([pack(part.column("doc_id").to_pylist(), np.diff(starts), ids)])], ["block"])

    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange("doc_id", "tie")
    blocks = ordered.sortWithinPartitions("doc_id", "tie").select("doc_id", "text").mapInArrow(run, "block binary")
    write_blocks(blocks, F.col("block"), path, per_file=_FILE)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (their 32-bit little-endian bytes) of the documents below ``path``.

    ``file`` is a document's file, and ``start`` the number of ids before it in that file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                file, before = batch.column("path")[row].as_py(), 0
                for keys, lengths, ids in unpack(batch.column("content")[row].as_buffer()):
                    ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
                    raw = pa.py_buffer(ids.astype("<u4").tobytes())
                    values = pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer((ends * 4).astype(np.int32).tobytes()), raw])
                    yield pa.RecordBatch.from_arrays([pa.array([file] * len(keys)), pa.array(keys, pa.int64()), pa.array(before + ends[:-1]), values], ["file", "doc_id", "start", "ids"])
                    before += int(ends[-1])

    return read_files(spark, path).mapInArrow(run, "file string, doc_id bigint, start bigint, ids binary")


def id_file_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents' ids, each with end id 2, and report from the files where they lie, with a checksum."""
    path = run_dir(spark, "token-ids")
    write_ids(spark.read.parquet(f"{tables}/documents.parquet"), path, end=2)
    n = (F.length("ids") / 4).cast("long")
    read = materialize(read_ids(spark, path).select("file", "doc_id", "start", n.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))
    files = read.groupBy("file").agg(F.sum("n_tokens").alias("n"))  # one row a file
    before = files.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    return read.join(before, "file").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
