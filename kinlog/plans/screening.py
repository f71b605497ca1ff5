"""Publication screening jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinlog.operators import screening as G
from kinlog.session import run_dir
from kinlog.sources import read_table


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.scan_secrets(read_table(spark, tables_dir, "documents"))


def scan_credential_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.scan_credential_assignments(read_table(spark, tables_dir, "release_files"))


def scan_restricted_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.scan_restricted_content(read_table(spark, tables_dir, "documents"))


def screen_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.screen_paths(read_table(spark, tables_dir, "pages"))


def screen_release_job(files: DataFrame, out_dir: str) -> DataFrame:
    """Write all findings, then the verdict of every release; return the findings."""
    G.screen_release(files).write.mode("overwrite").parquet(f"{out_dir}/findings")
    findings = files.sparkSession.read.parquet(f"{out_dir}/findings")
    G.release_verdicts(files, findings).write.mode("overwrite").parquet(f"{out_dir}/verdicts")
    return findings


def screen_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    return screen_release_job(read_table(spark, tables_dir, "release_files"), run_dir(spark, "screen_release"))
