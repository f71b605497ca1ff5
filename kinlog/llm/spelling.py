"""Spelling variants: words one letter apart, each traced to the far more frequent form that it stands for.

If two words differ in one letter, the first or the last half of the shorter one is in both unharmed. So words
meet in buckets by either half. A bucket's words form one FM-index, which matches the half exactly and goes on
across the other half with one error allowed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlog.llm.suffix_index import SuffixIndex
from kinlog.session import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_RUN = "[A-Za-z\\u00C0-\\u00FF]+"  # letters of western European languages
_BUCKET = 50_000  # words of an index, about
_BATCH = 4_096  # words that are searched at once


def damaged(word: Column, doc_id: Column, one_in: int = 199) -> Column:
    """``word`` without one of its letters in about one of ``one_in`` cases, which a checksum picks: typing errors to be found."""
    sum_ = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), word))
    at = (sum_ % F.length(word)).cast("int")
    return F.when(sum_ % one_in == 0, F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))).otherwise(word)


def vocabulary(docs: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and ``n`` of each word that is long and frequent enough, typing errors put in; null texts have none."""
    words = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(_RUN), F.lit(0))
    words = docs.select("doc_id", F.explode(words).alias("word")).select(damaged(F.col("word"), F.col("doc_id")).alias("word"))
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _halves(size: Column, side: str, shortest: int) -> Column:
    """Letters of the half that a word shares with others of its ``size`` or longer, and with those one letter shorter."""
    half = lambda n: (F.floor(n / 2) if side == "left" else F.ceil(n / 2)).cast("int")
    return F.array_distinct(F.array(half(size), half(F.greatest(size - 1, F.lit(shortest)))))


def _search(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Near words of each row's word in one bucket."""
    turn = -1 if key[0].as_py() == "left" else 1  # the index reads backwards, so words that share their beginning are turned round
    words = [w[::turn] for w in rows["word"].to_pylist()]
    counts = dict(zip(words, rows["n"].to_pylist()))
    known = sorted(counts)
    index, exact = SuffixIndex(known), np.asarray(rows["exact"], np.int64)
    found = []
    for a in range(0, len(words), _BATCH):
        word, near = index.one_error(words[a : a + _BATCH], exact[a : a + _BATCH])
        found.append(np.unique(np.stack([word + a, near], axis=1), axis=0))
    word, near = np.concatenate(found).T
    near = [known[i] for i in near]
    return pa.table({"word": rows["word"].take(pa.array(word)), "near": pa.array([w[::turn] for w in near], pa.string()), "near_n": pa.array([counts[w] for w in near], pa.int64())})


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` of all pairs of words that are one letter apart, both ways round.

    ``words`` holds distinct words of at least two letters and their counts ``n``.
    """
    count, shortest = words.agg(F.count("*"), F.coalesce(F.min(F.length("word")), F.lit(2))).first()
    buckets = count * 3 // _BUCKET + 1
    sides = [words.select("word", "n", F.lit(side).alias("side"), F.explode(_halves(F.length("word"), side, shortest)).alias("exact")) for side in ("left", "right")]
    half = F.when(F.col("side") == "left", F.left("word", "exact")).otherwise(F.right("word", "exact"))
    rows = sides[0].union(sides[1]).withColumn("bucket", F.pmod(F.xxhash64(half), F.lit(buckets)))
    return rows.groupBy("side", "bucket").applyInArrow(_search, "word string, near string, near_n long").distinct()


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """The form that each word is a variant of, if any.

    ``form`` is the most frequent near word (of equals the first by code points), if it is at least ``times`` as
    frequent as the word. ``root`` follows forms to the last. ``n_near`` counts all near words.
    """
    words = materialize(words.select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.n") >= times * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.n")).alias("form_n"))
    forms = materialize(forms)
    # Each round doubles the steps taken. A form is several times as frequent as its variant, so few rounds are needed.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = stepped.select("word", "root")
        if stepped.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def variant_report(spark: SparkSession, tables: str) -> DataFrame:
    """Spelling variants among the words of ``documents``."""
    return spelling_variants(vocabulary(spark.read.parquet(f"{tables}/documents.parquet")))
