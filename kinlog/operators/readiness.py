"""Thirty-day multi-source readiness and the release gate over stored exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlog.functions import jsonv
from kinlog.operators import bundles as B

SOURCES = ["ledger", "telemetry", "care_events", "records"]


def _window(date: Column, start: dt.date, days: int) -> Column:
    return F.date_add(F.lit(start), (F.floor(F.datediff(date, F.lit(start)) / days) * days).cast("int"))


def thirty_day_readiness(source_days: DataFrame, start: dt.date, days: int = 30, min_days: int = 21) -> DataFrame:
    """Per patient and tumbling window: covered days per source and whether every source reaches ``min_days``.

    ``source_days`` holds ``(patient_id, source, day)`` rows; repeated days count once. Only windows in which
    the patient has some data are reported, so no patient-by-window grid is enumerated.
    """
    d = source_days.where(F.col("day").isNotNull()).select(
        "patient_id", "source", "day", _window(F.col("day"), start, days).alias("window_start")).distinct()
    counts = d.groupBy("patient_id", "window_start").pivot("source", SOURCES).agg(F.count(F.lit(1)))
    cols = [F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(f"{s}_days") for s in SOURCES]
    out = counts.select("patient_id", "window_start",
                        F.date_add("window_start", days - 1).alias("window_end"), *cols)
    missing = F.array_compact(F.array(*[F.when(F.col(f"{s}_days") < min_days, F.lit(s)) for s in SOURCES]))
    return out.select("*", missing.alias("short_sources"),
                      F.when(F.size(missing) == 0, "ready").otherwise("insufficient_data").alias("status"))


RELEASE_CHECKS = ["classified", "id-prefix", "type-counts", "no-findings", "full-coverage", "no-gaps",
                  "accepted-summary"]


def audit_release(bundles: DataFrame, analyzed: DataFrame, readiness: DataFrame, coverage: DataFrame,
                  verdicts: DataFrame, expected_counts: dict[str, int], window_days: int = 7) -> DataFrame:
    """One row per (bundle, check) with ``ok``, plus a ``release`` row that holds only when every check does."""
    e = analyzed
    tagged = B.has_classification_tag(jsonv.parse(F.col("body")))
    bundle_tag = bundles.select("bundle_id", tagged.alias("_bundle_tagged"),
                                jsonv.get(jsonv.parse(F.col("body")), "$.id", "string").alias("_bid"))
    entries = e.groupBy("bundle_id").agg(
        F.bool_and(F.col("invalid_reason").isNull() | (F.col("invalid_reason") != "synthetic-classification-required"))
        .alias("_all_tagged"),
        F.bool_and(F.coalesce(F.col("resource_id").startswith("synthetic-"), F.lit(False))).alias("_ids"),
        *[F.count_if(F.col("resource_type") == t).alias(f"_n_{t}") for t in expected_counts],
        F.count(F.lit(1)).alias("_n"))
    counts_ok = None
    for t, n in expected_counts.items():
        c = F.col(f"_n_{t}") == n
        counts_ok = c if counts_ok is None else counts_ok & c
    counts_ok = counts_ok & (F.col("_n") == sum(expected_counts.values()))
    dates = B.event_facts(e).select("bundle_id", F.to_date(F.substring("effective_time", 1, 10)).alias("d")) \
        .groupBy("bundle_id").agg(F.count_distinct("d").alias("_days"), F.min("d").alias("_first"),
                                  F.max("d").alias("_last"))
    accepted = verdicts.groupBy("bundle_id").agg(
        F.bool_or((F.col("verdict") == "ready_for_human_review") & F.col("review_required") & ~F.col("shareable"))
        .alias("_accepted"))
    j = bundle_tag.join(entries, "bundle_id", "left").join(readiness.select("bundle_id", "status"), "bundle_id", "left") \
        .join(coverage.select("bundle_id", "ratio"), "bundle_id", "left").join(dates, "bundle_id", "left") \
        .join(accepted, "bundle_id", "left")
    checks = {
        "classified": F.col("_bundle_tagged") & F.col("_all_tagged"),
        "id-prefix": F.coalesce(F.col("_bid").startswith("synthetic-"), F.lit(False)) & F.col("_ids"),
        "type-counts": counts_ok,
        "no-findings": F.col("status") == "ready",
        "full-coverage": F.col("ratio") == 1.0,
        "no-gaps": (F.col("_days") == window_days) & (F.datediff("_last", "_first") == window_days - 1),
        "accepted-summary": F.col("_accepted"),
    }
    rows = j.select("bundle_id", F.explode(F.array(*[
        F.struct(F.lit(k).alias("check"), F.coalesce(v, F.lit(False)).alias("ok")) for k, v in checks.items()]))
        .alias("c")).select("bundle_id", "c.check", "c.ok")
    release = rows.groupBy("bundle_id").agg(F.bool_and("ok").alias("ok")).select(
        "bundle_id", F.lit("release").alias("check"), "ok")
    return rows.unionByName(release)
