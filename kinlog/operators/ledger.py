"""Daily-ledger analytics: date normalization, structural audit, profiles and correlations.

Measures are text in the ledger. They are read as finite numbers after
stripping; blank or non-numeric cells are NULL and are skipped, never zero.
Statistics report how many values they used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlog.functions.dates import ledger_date_parts
from kinlog.functions.numbers import exact_decimal, finite_number, round_half_up
from kinlog.functions.text import is_blank
from kinlog.sources.tables import LEDGER_COLUMNS

NUMERIC_LEDGER_COLUMNS = [
    "Bowel", "Movi", "Emerg_Call", "Condition_Num", "Weather_Avg", "Weather_Min", "Weather_Max",
    "Switchbot_Avg", "Switchbot_Min", "Switchbot_Max",
]
# Measures paired by pearson_correlation, in pair order.
CORRELATION_MEASURES = ["Bowel", "Movi", "Condition_Num", "Weather_Avg", "Switchbot_Avg"]
WEEKEND_DAY_TEXT = ["Sat", "Sun"]
# English three-letter weekday names, Sunday first (the order of dayofweek).
DAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def measure(name: str) -> Column:
    return finite_number(F.col(name))


def normalize_ledger_dates(ledger: DataFrame) -> DataFrame:
    """Calendar date of every ledger row and the date form that matched."""
    d, fmt = ledger_date_parts(F.col("Date"))
    return ledger.select("row_id", "subject_id", F.col("Date").alias("raw"), d.alias("log_date"),
                         fmt.alias("format"))


def with_log_date(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("log_date", ledger_date_parts(F.col("Date"))[0])


def header_matches(ledger: DataFrame) -> bool:
    """True when the 25 text columns after subject_id and row_id are the ledger columns in order."""
    return ledger.columns[2:] == LEDGER_COLUMNS and ledger.columns[:2] == ["subject_id", "row_id"]


def audit_ledger(ledger: DataFrame, subjects: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Findings: header mismatch (of ``stored``, the ledger as its file has it, if given), bad dates, bad numbers, duplicate dates, subjects without rows."""
    spark = ledger.sparkSession
    schema = "subject_id bigint, row_id bigint, check string, detail string"
    parts = []
    if not header_matches(stored if stored is not None else ledger):
        parts.append(spark.createDataFrame([(None, None, "header-mismatch", None)], schema))
    cols = [c for c in NUMERIC_LEDGER_COLUMNS if c in ledger.columns]
    dated = with_log_date(ledger)
    checks = [F.when(F.col("log_date").isNull(), F.struct(F.lit("bad-date").alias("check"),
                                                           F.lit(None).cast("string").alias("detail")))]
    for c in cols:
        bad = ~is_blank(F.col(c)) & measure(c).isNull()
        checks.append(F.when(bad, F.struct(F.lit("bad-number").alias("check"), F.lit(c).alias("detail"))))
    # Dates held by several rows of a subject: counted per (subject, date) with a partial aggregate, so
    # undated rows never gather in one group.
    repeated = dated.where(F.col("log_date").isNotNull()).groupBy("subject_id", "log_date") \
        .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("subject_id", "log_date",
                                                                           F.lit(True).alias("_repeated"))
    dated = dated.join(repeated, ["subject_id", "log_date"], "left")
    dup = F.when(F.col("_repeated").isNotNull(),
                 F.struct(F.lit("duplicate-date").alias("check"), F.lit(None).cast("string").alias("detail")))
    row_findings = (
        dated.select("subject_id", "row_id", F.array_compact(F.array(*checks, dup)).alias("f"))
        .select("subject_id", "row_id", F.explode("f").alias("f"))
        .select("subject_id", "row_id", "f.check", "f.detail")
    )
    parts.append(row_findings)
    empty = (
        subjects.select("subject_id").distinct()
        .join(ledger.select("subject_id").distinct(), "subject_id", "left_anti")
        .select("subject_id", F.lit(None).cast("bigint").alias("row_id"), F.lit("empty-ledger").alias("check"),
                F.lit(None).cast("string").alias("detail"))
    )
    parts.append(empty)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _mean2(values: Column) -> Column:
    return round_half_up(F.avg(exact_decimal(values)))


def ledger_profile(ledger: DataFrame) -> DataFrame:
    """Rows, indoor and outdoor means and bowel total per subject and month of the log date."""
    return (
        with_log_date(ledger)
        .groupBy("subject_id", F.trunc("log_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            _mean2(measure("Switchbot_Avg")).alias("indoor_mean"),
            _mean2(measure("Weather_Avg")).alias("outdoor_mean"),
            F.coalesce(F.sum(measure("Bowel")), F.lit(0.0)).cast("bigint").alias("bowel_total"),
        )
    )


def weekday_coverage(ledger: DataFrame) -> DataFrame:
    """Weekday and weekend rows by stored day text, and rows whose day text disagrees with the date."""
    weekend = F.col("Day").isin(WEEKEND_DAY_TEXT)
    day_name = F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.dayofweek("log_date"))
    mismatch = F.col("log_date").isNotNull() & ~F.col("Day").eqNullSafe(day_name)
    return (
        with_log_date(ledger)
        .groupBy("subject_id")
        .agg(
            F.count_if(~F.coalesce(weekend, F.lit(False))).alias("weekday_rows"),
            F.count_if(F.coalesce(weekend, F.lit(False))).alias("weekend_rows"),
            F.count_if(mismatch).alias("mismatched_rows"),
        )
    )


def pearson(x: Column, y: Column) -> tuple[Column, Column]:
    """(n, r) aggregate expressions over pairs where both are non-NULL; r is NaN when undefined."""
    both = x.isNotNull() & y.isNotNull()
    xx = F.when(both, x)
    yy = F.when(both, y)
    n = F.count(xx)
    r = F.try_divide(F.covar_samp(xx, yy), F.stddev_samp(xx) * F.stddev_samp(yy))
    r = F.when((n >= 2) & (F.stddev_samp(xx) > 0) & (F.stddev_samp(yy) > 0), r)
    return n, F.coalesce(r, F.lit(float("nan")))


def pearson_correlation(ledger: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """Sample Pearson r and pair count for every unordered measure pair, per subject.

    Pairs are unpivoted into rows first, so one partial aggregation computes
    all of them in a single pass over the ledger.
    """
    measures = measures or CORRELATION_MEASURES
    pairs = [(a, b) for i, a in enumerate(measures) for b in measures[i + 1:]]
    long = ledger.select(
        "subject_id",
        F.explode(F.array(*[
            F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"), measure(a).alias("xv"), measure(b).alias("yv"))
            for a, b in pairs
        ])).alias("p"),
    ).select("subject_id", "p.*")
    n, r = pearson(F.col("xv"), F.col("yv"))
    return long.groupBy("subject_id", "x", "y").agg(n.alias("n"), r.alias("r"))


def lagged_correlation(ledger: DataFrame, max_lag: int = 3) -> DataFrame:
    """Pearson r of indoor mean on day d against condition score on day d + lag, per subject and lag.

    Only dates that occur once in a subject's ledger are used. The lag is an
    equi-join key (date + lag), so no range join is needed.
    """
    dated = with_log_date(ledger).where(F.col("log_date").isNotNull())
    once = dated.groupBy("subject_id", "log_date").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") == 1)
    unique = (
        dated.join(once.select("subject_id", "log_date"), ["subject_id", "log_date"], "left_semi")
        .select("subject_id", "log_date", measure("Switchbot_Avg").alias("indoor"),
                measure("Condition_Num").alias("condition"))
    )
    left = unique.where(F.col("indoor").isNotNull()).select(
        "subject_id", "indoor", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_days"),
        "log_date",
    ).withColumn("target", F.date_add("log_date", F.col("lag_days")))
    right = unique.where(F.col("condition").isNotNull()).select(
        "subject_id", F.col("log_date").alias("target"), "condition")
    n, r = pearson(F.col("indoor"), F.col("condition"))
    stats = left.join(right, ["subject_id", "target"]).groupBy("subject_id", "lag_days").agg(
        n.alias("n"), r.alias("r"))
    grid = ledger.select("subject_id").distinct().select(
        "subject_id", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_days"))
    return grid.join(stats, ["subject_id", "lag_days"], "left").select(
        "subject_id", F.col("lag_days").cast("int").alias("lag_days"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.col("r"), F.lit(float("nan"))).alias("r"))


def retention_expiry(ledger: DataFrame, as_of: dt.date, retention_days: int) -> DataFrame:
    """Dated ledger rows whose retention ended before ``as_of``; undated rows are never expired."""
    dated = with_log_date(ledger).where(F.col("log_date").isNotNull())
    expires = F.date_add(F.col("log_date"), retention_days)
    return dated.where(expires < F.lit(as_of)).select(
        "row_id", "subject_id", "log_date", expires.alias("expires_on"),
        F.datediff(F.lit(as_of), expires).alias("days_past"))


def small_cell_suppression(ledger: DataFrame, threshold: int = 10) -> DataFrame:
    """Rows and distinct subjects per (month, stored day text); cells under ``threshold`` subjects are hidden."""
    agg = (
        with_log_date(ledger).where(F.col("log_date").isNotNull())
        .groupBy(F.trunc("log_date", "month").alias("month"), F.col("Day").alias("day_text"))
        .agg(F.count_distinct("subject_id").alias("n"), F.count(F.lit(1)).alias("rows"))
    )
    small = F.col("n") < threshold
    return agg.select(
        "month", "day_text",
        F.when(~small, F.col("n")).alias("n"),
        F.when(~small, F.col("rows")).alias("rows"),
        small.alias("suppressed"),
    )


def correlation_report(ledger: DataFrame) -> DataFrame:
    """Per subject: rows, indoor and outdoor means with counts, weekday/weekend rows, bowel total, condition-indoor r."""
    indoor = measure("Switchbot_Avg")
    outdoor = measure("Weather_Avg")
    n_pairs, r = pearson(measure("Condition_Num"), indoor)
    weekend = F.coalesce(F.col("Day").isin(WEEKEND_DAY_TEXT), F.lit(False))
    return ledger.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("rows"),
        _mean2(indoor).alias("indoor_mean"),
        F.count(indoor).alias("n_indoor"),
        _mean2(outdoor).alias("outdoor_mean"),
        F.count(outdoor).alias("n_outdoor"),
        F.count_if(~weekend).alias("weekday_rows"),
        F.count_if(weekend).alias("weekend_rows"),
        F.coalesce(F.sum(measure("Bowel")), F.lit(0.0)).cast("bigint").alias("bowel_total"),
        F.round(r, 4).alias("r"),
        n_pairs.alias("n_pairs"),
    )
