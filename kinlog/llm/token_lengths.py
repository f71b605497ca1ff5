"""An exact histogram of encoded lengths, whose sums answer questions about every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinlog.llm.bpe import SharedEncoder
from kinlog.llm.words import slices
from kinlog.session import materialize


def token_counts(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row; a null or empty text has none."""
    shared = SharedEncoder(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                n = pa.array(shared.get().count(part.column("text")), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), n], ["doc_id", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens bigint")


def length_table(counts: DataFrame, block: int = 1024) -> DataFrame:
    """One row for each length that occurs in ``n_tokens``, taken as a context limit.

    * ``n_tokens``, ``n_docs``: the length and its documents
    * ``docs_within``, ``tokens_within``: documents of at most this length and their tokens
    * ``docs_over``: longer documents
    * ``tokens_truncated``: all tokens if every document is cut at this length
    * ``quantile``: share of documents of at most this length

    Sums run inside blocks of lengths and over the blocks' totals, so no task sorts all lengths. An
    empty table gives no rows.
    """
    lengths = materialize(counts.groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    lengths = lengths.withColumn("block", F.floor(F.col("n_tokens") / block))
    totals = lengths.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens"))
    blocks = totals.select(
        "block",
        (F.sum("docs").over(Window.orderBy("block")) - F.col("docs")).alias("docs_before"),
        (F.sum("tokens").over(Window.orderBy("block")) - F.col("tokens")).alias("tokens_before"),
        F.sum("docs").over(Window.partitionBy()).alias("docs_all"),
    )
    inside = Window.partitionBy("block").orderBy("n_tokens")
    within = F.col("docs_before") + F.sum("n_docs").over(inside)
    tokens = F.col("tokens_before") + F.sum(F.col("n_docs") * F.col("n_tokens")).over(inside)
    over = F.col("docs_all") - F.col("docs_within")
    return (
        lengths.join(blocks, "block")
        .select("n_tokens", "n_docs", within.alias("docs_within"), tokens.alias("tokens_within"), "docs_all")
        .select("n_tokens", "n_docs", "docs_within", "tokens_within", over.alias("docs_over"),
                (F.col("tokens_within") + over * F.col("n_tokens")).alias("tokens_truncated"),
                (F.col("docs_within") / F.col("docs_all")).alias("quantile"))
    )


def truncated_tokens(table: DataFrame, limit: int) -> DataFrame:
    """All tokens left if every document is cut at ``limit``, which need not occur as a length: one row."""
    longer = F.coalesce(F.sum(F.when(F.col("n_tokens") > limit, F.col("n_docs"))), F.lit(0))
    shorter = F.coalesce(F.sum(F.when(F.col("n_tokens") <= limit, F.col("n_docs") * F.col("n_tokens"))), F.lit(0))
    return table.agg((shorter + longer * limit).alias("tokens"))


def document_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """The length table of all documents under the word vocabulary."""
    return length_table(token_counts(spark.read.parquet(f"{tables}/documents.parquet")))
