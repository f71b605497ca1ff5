"""Byte-pair encoding of texts through a table of distinct words, and decoding through a table of pieces.

A vocabulary with word ends never joins text across white space. So each batch of texts is split into
words, every distinct word is encoded once, and the ids are joined back by position. The work grows with
the distinct words of a batch, and no row leaves its task.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlog.llm.words import distinct_words, slices

WORD_BPE = "word_bpe_49k.json"
_SLICE = 2 << 20  # bytes of text encoded at once; the tables of words and ids take about fifteen times as much

# Words of printable ASCII and Latin-1 letters. Their case, normal form and pieces need no Unicode tables.
_PLAIN = "^[!-~À-ÖØ-öø-ÿ]{1,1000}$"
_PIECE = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ\n]+")


def tokenizer_file(name: str = WORD_BPE, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts as the tokenizers library does, without adding special tokens.

    ``spec`` is the content of a tokenizer file with a BPE model that marks word ends. Plain words are
    merged in bulk by the same ranks; all other words, and strings of special tokens, go to the library.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        import tiktoken
        from tokenizers import Tokenizer

        model = json.loads(spec)["model"]
        end = model.get("end_of_word_suffix")
        if not end:
            raise ValueError("the vocabulary has no word ends, so its words can't be encoded one by one")
        self.library = Tokenizer.from_str(spec)
        self.library.no_truncation()
        self.library.no_padding()
        self.pieces = [self.library.id_to_token(i) or "" for i in range(self.library.get_vocab_size())]
        special = {t.content for t in self.library.get_added_tokens_decoder().values()}
        self.special = "|".join(map(re.escape, sorted(special))) or "$^"
        shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte = {chr(b): b for b in shown}
        byte |= {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*shown}))}
        ranks = {}
        for piece, i in model["vocab"].items():
            if piece not in special:
                ranks[bytes(byte[c] for c in piece.removesuffix(end)) + b"\0" * piece.endswith(end)] = i
        self.line = ranks[b"\n"]
        self.merger = tiktoken.Encoding("words", pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks=ranks, special_tokens={})

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words, and the start and number of each word's ids among them."""
        special = pc.match_substring_regex(words, self.special)
        plain = np.asarray(pc.and_not(pc.match_substring_regex(words, _PLAIN), special))
        order, split = np.argsort(~plain, kind="stable"), int(plain.sum())
        lengths, parts = np.zeros(len(words), np.int64), [np.zeros(0, np.uint32)]
        if split:
            text = "\n".join(words.filter(pa.array(plain)).to_pylist()).lower() + "\n"
            ids = self.merger.encode_to_numpy(_PIECE.sub("\\g<0>\0", text), disallowed_special=())
            ends = ids == self.line
            lengths[order[:split]] = np.diff(np.flatnonzero(ends), prepend=-1) - 1
            parts.append(ids[~ends])
        if split < len(words):
            rest = self.library.encode_batch_fast(words.filter(pa.array(~plain)).to_pylist(), add_special_tokens=False)
            lengths[order[split:]] = [len(x.ids) for x in rest]
            parts += [np.array(x.ids, np.uint32) for x in rest]
        starts = np.zeros(len(words), np.int64)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        return np.concatenate(parts), starts, lengths

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text."""
        words, index, bounds = distinct_words(texts)
        before = np.concatenate([[0], np.cumsum(self.encode_words(words)[2][index])])
        return np.diff(before[bounds])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and where each text's ids start, with the end."""
        words, index, bounds = distinct_words(texts)
        table, starts, lengths = self.encode_words(words)
        lengths = lengths[index]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        where = np.arange(ends[-1]) + np.repeat(starts[index] - ends[:-1], lengths)
        return table[where], ends[bounds]

    def encode_rows(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """``doc_id`` and ``ids`` of a batch of any size, a few rows at a time to bound memory."""
        for part in slices(batch, most=_SLICE):
            ids, starts = self.encode(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])


class SharedEncoder:
    """A vocabulary sent to the executors once; every Python worker builds its encoder from it once."""

    _built: dict[int, WordEncoder] = {}

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spec = spark.sparkContext.broadcast(Path(path or tokenizer_file()).read_text(encoding="utf-8"))

    def get(self) -> WordEncoder:
        key = hash(self.spec.value)
        if key not in self._built:
            self._built.clear()
            self._built[key] = WordEncoder(self.spec.value)
        return self._built[key]


def encode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row; a null or empty text has no ids.

    Rows with the same ``doc_id`` are encoded each on its own. Other columns are left out.
    """
    shared = SharedEncoder(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from shared.get().encode_rows(batch)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``decoded`` to rows with ``doc_id`` and ``ids``: the ids' pieces, one space between them.

    Null ids, and ids that the vocabulary lacks, give no piece.
    """
    shared = SharedEncoder(encoded.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array([*shared.get().pieces, None])
        for batch in batches:
            lists = batch.column("ids")
            ids = np.asarray(pc.fill_null(lists.values, -1))
            known = pc.take(pieces, pa.array(np.where((ids < 0) | (ids >= len(pieces) - 1), len(pieces) - 1, ids)))
            bounds = np.asarray(lists.offsets)
            if known.null_count:
                kept = np.asarray(known.is_valid())
                bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
                known = known.drop_null()
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), known), " ")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, text], ["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, decoded string")


def encoding_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode every document: number of ids, and digests of the ids and of the decoded text."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return decode(encode(docs)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
