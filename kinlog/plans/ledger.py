"""Ledger analytics jobs over a folder of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlog.operators import ledger as L
from kinlog.session import run_dir
from kinlog.sources import LEDGER_COLUMNS, read_table
from kinlog.sources.tables import table_path


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_rows")


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger with the columns that its file has, not those that are expected."""
    return spark.read.parquet(table_path(tables_dir, "ledger_rows"))


def normalize_ledger_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.normalize_ledger_dates(_ledger(spark, tables_dir))


def audit_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.audit_ledger(_ledger(spark, tables_dir), read_table(spark, tables_dir, "care_subjects"), _stored(spark, tables_dir))


def ledger_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.ledger_profile(_ledger(spark, tables_dir))


def weekday_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.weekday_coverage(_ledger(spark, tables_dir))


def pearson_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.pearson_correlation(_ledger(spark, tables_dir))


def lagged_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.lagged_correlation(_ledger(spark, tables_dir))


def retention_expiry(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2035, 3, 31),
                     retention_days: int = 90) -> DataFrame:
    return L.retention_expiry(_ledger(spark, tables_dir), as_of, retention_days)


def small_cell_suppression(spark: SparkSession, tables_dir: str, threshold: int = 10) -> DataFrame:
    return L.small_cell_suppression(_ledger(spark, tables_dir), threshold)


def ledger_correlation_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit the ledger header first, then report per-subject statistics.

    A ledger whose columns are not the 25 expected ones in order is refused:
    statistics over shifted columns would be silently wrong.
    """
    ledger = _ledger(spark, tables_dir)
    if not L.header_matches(_stored(spark, tables_dir)):
        raise ValueError("ledger header does not match the expected 25 columns; refusing to compute statistics")
    return L.correlation_report(ledger)


# Reference SQL (DuckDB dialect) over the raw tables, used to test the Spark jobs.
_LEDGER_DATES_SQL = r"""
WITH s AS (SELECT subject_id, row_id, Day, Switchbot_Avg, Weather_Avg, Bowel,
                  regexp_replace(coalesce(Date, ''), '^\s+|\s+$', '', 'g') AS d FROM ledger_rows),
p AS (SELECT *,
  CASE WHEN regexp_full_match(d, '(\d{4})-(\d{1,2})-(\d{1,2})')
       THEN try(make_date(CAST(regexp_extract(d, '^(\d+)-(\d+)-(\d+)$', 1) AS INT),
                          CAST(regexp_extract(d, '^(\d+)-(\d+)-(\d+)$', 2) AS INT),
                          CAST(regexp_extract(d, '^(\d+)-(\d+)-(\d+)$', 3) AS INT))) END AS d1,
  CASE WHEN regexp_full_match(d, '(\d{4})/(\d{1,2})/(\d{1,2})')
       THEN try(make_date(CAST(regexp_extract(d, '^(\d+)/(\d+)/(\d+)$', 1) AS INT),
                          CAST(regexp_extract(d, '^(\d+)/(\d+)/(\d+)$', 2) AS INT),
                          CAST(regexp_extract(d, '^(\d+)/(\d+)/(\d+)$', 3) AS INT))) END AS d2,
  CASE WHEN regexp_full_match(d, '(\d{1,2})/(\d{1,2})/(\d{4})')
       THEN try(make_date(CAST(regexp_extract(d, '^(\d+)/(\d+)/(\d+)$', 3) AS INT),
                          CAST(regexp_extract(d, '^(\d+)/(\d+)/(\d+)$', 1) AS INT),
                          CAST(regexp_extract(d, '^(\d+)/(\d+)/(\d+)$', 2) AS INT))) END AS d3,
  CASE WHEN regexp_full_match(d, '(\d{1,2})/(\d{1,2})/(\d{2})')
       THEN try(make_date(2000 + CAST(regexp_extract(d, '^(\d+)/(\d+)/(\d+)$', 3) AS INT),
                          CAST(regexp_extract(d, '^(\d+)/(\d+)/(\d+)$', 1) AS INT),
                          CAST(regexp_extract(d, '^(\d+)/(\d+)/(\d+)$', 2) AS INT))) END AS d4
  FROM s)
SELECT *, coalesce(d1, d2, d3, d4) AS log_date FROM p
"""

WEEKDAY_COVERAGE_SQL = "WITH l AS (" + _LEDGER_DATES_SQL + r""")
SELECT subject_id,
       count(*) FILTER (WHERE Day IS NULL OR Day NOT IN ('Sat', 'Sun')) AS weekday_rows,
       count(*) FILTER (WHERE Day IN ('Sat', 'Sun')) AS weekend_rows,
       count(*) FILTER (WHERE log_date IS NOT NULL AND Day IS DISTINCT FROM strftime(log_date, '%a')) AS mismatched_rows
FROM l GROUP BY subject_id
"""

SMALL_CELL_SUPPRESSION_SQL = "WITH l AS (" + _LEDGER_DATES_SQL + r"""),
c AS (SELECT date_trunc('month', log_date)::DATE AS month, Day AS day_text,
             count(DISTINCT subject_id) AS n, count(*) AS rows
      FROM l WHERE log_date IS NOT NULL GROUP BY ALL)
SELECT month, day_text, CASE WHEN n >= 10 THEN n END AS n, CASE WHEN n >= 10 THEN rows END AS rows,
       n < 10 AS suppressed FROM c
"""


# Every cell is quoted and no space is trimmed, so that any text is read back as it was.
CSV_FORMAT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_ledger_job(ledger: DataFrame, out_dir: str) -> DataFrame:
    """Write each person's ledger as a CSV dataset, then the manifest of all datasets; return the manifest.

    A dataset lies in ``out_dir/datasets/subject_id=<id>``: the 25 ledger columns in order, one record per row by
    row_id, NULL as blank. The manifest comes last, so a run that stopped halfway has none.
    """
    cells = ledger.select("subject_id", "row_id", *[F.coalesce(c, F.lit("")).alias(c) for c in LEDGER_COLUMNS])
    cells.repartition("subject_id").sortWithinPartitions("subject_id", "row_id", *LEDGER_COLUMNS).drop("row_id") \
        .write.mode("overwrite").partitionBy("subject_id").options(**CSV_FORMAT, quoteAll=True).csv(f"{out_dir}/datasets")
    manifest = L.with_log_date(ledger).groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("record_count"), F.min("log_date").alias("start_date"), F.max("log_date").alias("end_date"))
    manifest.write.mode("overwrite").parquet(f"{out_dir}/manifest")
    return ledger.sparkSession.read.parquet(f"{out_dir}/manifest")


def export_ledger_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_ledger_job(read_table(spark, tables_dir, "ledger_rows"), run_dir(spark, "export_ledger_dataset"))
