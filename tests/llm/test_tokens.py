"""Encoding, id files and length tables against the tokenizers library, on odd texts made up here."""

import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kinlog.llm import bpe, token_lengths, varbyte

TEXTS = [None, "", " ", "\n\t x", "I'm can't <|endoftext|>a b<|endof", "Σας ΟΔΟΣ é z İstanbul ß №5 ½ x²", "你好，世界 👩‍👩‍👧 \x00\x01 \x85",
         "!'s 'S don'T '' 'll", "é" * 1500, "ab " * 3000, "ab " * 3, "ab " * 3]


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns have the names of result columns.
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens long, ids string")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe.tokenizer_file())


def _ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_ids_and_decoded_text_equal_the_library(docs, library):
    for row in bpe.decode(bpe.encode(docs)).collect():
        expected = _ids(library, TEXTS[row.doc_id])
        assert row.ids == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def test_a_larger_batch_takes_no_more_memory():
    encoder = bpe.WordEncoder(Path(bpe.tokenizer_file()).read_text(encoding="utf-8"))
    peaks = []
    for rows in (100, 400):
        batch = pa.RecordBatch.from_pydict({"doc_id": [*range(rows)], "text": ["some plain words " * 1200] * rows})
        tracemalloc.start()
        assert sum(part.num_rows for part in encoder.encode_rows(batch)) == rows
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.3 * peaks[0]


def test_id_files_hold_all_documents_in_order(spark, docs, library, tmp_path):
    varbyte.write_ids(docs.union(docs.limit(1).selectExpr("null", "'ab'", "n_tokens", "ids")), f"{tmp_path}/ids", end=2)
    rows = varbyte.read_ids(spark, f"{tmp_path}/ids").orderBy("file", "start").collect()
    assert [r.doc_id for r in rows] == [None, *range(len(TEXTS))]
    for row in rows[1:]:
        expected = [*_ids(library, TEXTS[row.doc_id]), 2]
        assert row.ids == b"".join(i.to_bytes(4, "little") for i in expected)


def test_length_table_answers_for_any_limit(spark, docs, library):
    lengths = [len(_ids(library, t)) for t in TEXTS]
    table = token_lengths.length_table(token_lengths.token_counts(docs), block=4)
    for row in table.collect():
        assert row.docs_within == sum(n <= row.n_tokens for n in lengths)
        assert row.tokens_truncated == sum(min(n, row.n_tokens) for n in lengths)
    assert token_lengths.truncated_tokens(table, 5).first().tokens == sum(min(n, 5) for n in lengths)


def test_empty_tables(docs):
    none = docs.where("false")
    assert bpe.decode(bpe.encode(none)).isEmpty()
    assert token_lengths.length_table(token_lengths.token_counts(none)).isEmpty()
