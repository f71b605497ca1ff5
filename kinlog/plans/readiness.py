"""Readiness and release jobs over a folder of raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlog.operators import artifacts as A
from kinlog.operators import bundles as B
from kinlog.operators import care_events as C
from kinlog.operators import overlays as O
from kinlog.operators import readiness as RD
from kinlog.operators import records as R
from kinlog.operators import summaries as S
from kinlog.operators import telemetry as T
from kinlog.operators.ledger import with_log_date
from kinlog.session import materialize
from kinlog.sources import read_table

DATA_START = dt.date(2034, 10, 1)


def source_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(patient_id, source, day) from the ledger, valid telemetry, accepted care events and care records."""
    subjects = read_table(spark, tables_dir, "care_subjects").select("subject_id", "patient_id")
    ledger = with_log_date(read_table(spark, tables_dir, "ledger_rows")).join(subjects, "subject_id") \
        .select("patient_id", F.lit("ledger").alias("source"), F.col("log_date").alias("day"))
    hist = T.read_telemetry_history(read_table(spark, tables_dir, "telemetry_history")).where("valid") \
        .join(subjects, "subject_id").select("patient_id", F.lit("telemetry").alias("source"),
                                             F.col("ts").cast("date").alias("day"))
    events = C.accepted_events(read_table(spark, tables_dir, "care_events")).select(
        "patient_id", F.lit("care_events").alias("source"), F.col("local_date").try_cast("date").alias("day"))
    records = read_table(spark, tables_dir, "care_records")
    daily = R.checked_records(records, "daily").where("valid").select(
        F.split("record_path", "/").getItem(1).alias("patient_id"), F.lit("records").alias("source"),
        F.to_date(R._s(F.col("v"), "$.recorded_date")).alias("day"))
    weekly = R.expand_schedules(records).select(
        F.split("record_path", "/").getItem(1).alias("patient_id"), F.lit("records").alias("source"),
        F.to_date("date").alias("day"))
    return ledger.unionByName(hist).unionByName(events).unionByName(daily).unionByName(weekly)


def thirty_day_readiness(spark: SparkSession, tables_dir: str, start: dt.date = DATA_START) -> DataFrame:
    return RD.thirty_day_readiness(source_days(spark, tables_dir), start)


def audit_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    bundles = read_table(spark, tables_dir, "fhir_bundles")
    analyzed = materialize(B.analyze_entries(B.bundle_entries(bundles)))
    facts = B.citable_facts(analyzed)
    readiness = materialize(B.bundle_readiness(analyzed, bundles))
    coverage = B.fact_coverage(analyzed, bundles)
    verdicts = S.review_drafts(S.candidate_statements(bundles), facts, analyzed, readiness)
    return RD.audit_release(bundles, analyzed, readiness, coverage, verdicts, O.EXPECTED_SOURCE_COUNTS)


def detect_artifact_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored national-profile exports against fresh overlays of every bundle that may be overlaid."""
    bundles = read_table(spark, tables_dir, "fhir_bundles").select(F.col("bundle_path").alias("bundle_id"), "body")
    accepted = O.eligible_sources(bundles, materialize(B.bundle_entries(bundles))).select("bundle_id").distinct()
    sources = bundles.join(accepted, "bundle_id", "left_semi")
    fresh = F.explode(F.create_map(*[x for name, spec in O.OVERLAYS.items()
                                     for x in (F.lit(name), O.overlaid_bundle(F.col("body"), spec))]))
    expected = sources.select(F.col("bundle_id").alias("source_path"), fresh.alias("overlay", "fresh"))
    return A.detect_artifact_drift(read_table(spark, tables_dir, "derived_bundles"), expected)
