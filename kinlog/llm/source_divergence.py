"""How far the vocabulary of each source is from that of the other sources of its language, and by which terms."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinlog.llm.packed_terms import count_terms
from kinlog.llm.words import slices
from kinlog.session import materialize

SCALE = 1_000_000_000  # shares are whole numbers of billionths
SMOOTHING = 2  # added to every count, so that an absent term has a small share too


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            lang, source = (part.column(c).dictionary_encode() for c in ("lang", "source"))
            pair = np.asarray(lang.indices, np.int64) * len(source.dictionary) + np.asarray(source.indices)
            _, row, group = np.unique(pair, return_index=True, return_inverse=True)
            terms, group, times, texts = count_terms(part.column("text"), group)
            rows = pa.array(row[group])
            columns = [part.column("lang").take(rows), part.column("source").take(rows), terms, pa.array(times), pa.array(texts)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, at least 1; decimals keep counts of any size exact."""
    raised = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE)
    return 1 + F.call_function("div", raised, F.greatest(total + SMOOTHING * terms, F.lit(1)).cast("decimal(20,0)"))


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Rank the other sources of a language by their distance from each source, and the terms that mark it.

    Only terms in at least ``min_docs`` documents of a language count there. Part ``pair`` has one row per other
    source, farthest first: the triangular discrimination of both vocabularies. Part ``term`` has the ``top`` terms
    that the source uses more than its language does. Null texts, languages and sources are read as empty
    strings, each row is a document of its own, and a source without any term still gets its pairs.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = docs.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    anywhere = Window.partitionBy("lang", "term")
    counts = counts.select("lang", "source", "term", "n", F.sum("n").over(anywhere).alias("lang_n"), F.sum("docs").over(anywhere).alias("docs"))
    counts = materialize(counts.where(F.col("docs") >= min_docs).drop("docs"))

    sizes = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    groups = groups.join(sizes, "lang", "left").na.fill(0)
    groups = materialize(groups.withColumn("absent", _share(F.lit(0), F.col("total"), F.col("terms"))))
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))
    shares = materialize(shares.withColumn("q", _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).select("lang", "source", "term", "p", "q", "absent"))

    # A pair's sum starts as if all terms were absent from both. Terms of one source correct it through the few
    # distinct shares that the source has, and only terms that both sources have are compared one by one.
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"))
    nothing = _apart(F.col("absent"), F.col("item_absent"))
    elsewhere = F.col("source") != F.col("item")
    empty = groups.join(other, "lang").where(elsewhere).select("lang", "source", "item", (nothing * F.col("terms")).alias("value"))
    levels = shares.groupBy("lang", "source", "absent", "p").count().join(other, "lang").where(elsewhere)
    alone = levels.groupBy("lang", "source", "item").agg(F.sum((_apart(F.col("p"), F.col("item_absent")) - nothing) * F.col("count")).alias("value"))
    theirs = shares.select("lang", "term", F.col("source").alias("item"), F.col("p").alias("item_p"), F.col("absent").alias("item_absent"))
    joint = _apart(F.col("p"), F.col("item_p")) - _apart(F.col("p"), F.col("item_absent")) - _apart(F.col("absent"), F.col("item_p")) + nothing
    both = shares.join(theirs, ["lang", "term"]).where(F.col("source") < F.col("item")).groupBy("lang", "source", "item").agg(F.sum(joint).alias("value"))
    both = materialize(both)
    turned = lambda pairs: pairs.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    alone = materialize(alone)
    pairs = empty.union(alone).union(turned(alone)).union(both).union(turned(both)).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    marks = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), _apart(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marks = marks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    ranked = pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")).unionByName(marks.withColumn("part", F.lit("term")))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def divergence_report(spark: SparkSession, tables: str) -> DataFrame:
    """Distances between the sources of ``documents``, and the terms that mark each source."""
    return source_divergence(spark.read.parquet(f"{tables}/documents.parquet"))
