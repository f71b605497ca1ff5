"""Raw binary files written and read by Spark, so that they can lie in any store that Spark reaches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_blocks(df: DataFrame, block: Column, path: str, between: str = "\n", per_file: int = 0) -> None:
    """Write each row's bytes one after another, ``between`` after each; one file for a partition.

    ``per_file`` bounds the rows of a file, 0 doesn't.
    """
    bytes_as_they_are = df.select(block.cast("binary").cast("string").alias("value"))
    bytes_as_they_are.write.option("lineSep", between).option("maxRecordsPerFile", per_file).text(path)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``content`` of every file below a folder; empty files are left out."""
    files = spark.read.format("binaryFile").load(path)
    return files.where(F.col("length") > 0).select("path", "content")
