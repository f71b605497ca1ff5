"""Care-record export jobs over a folder of raw tables: validation, mapping, bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlog.functions.numbers import plain_decimal_text
from kinlog.operators import artifacts as A
from kinlog.operators import bundles as B
from kinlog.operators import records as R
from kinlog.operators import weekly as W
from kinlog.session import materialize, run_dir
from kinlog.sources import read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "care_records")


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.validate_records(_records(spark, tables_dir))


def validate_weekly_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.validate_weekly_records(_records(spark, tables_dir))


def expand_schedules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.expand_schedules(_records(spark, tables_dir)).select(
        "record_path", "date", "event_kind", "resource_id", "slot_or_kind", "local_time", "taken", "value",
        "dose_value", "dose_unit")


def map_medication_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = R.daily_resources(_records(spark, tables_dir)).where(F.col("resource_type") == "MedicationStatement")
    return r.select(
        "record_path", "resource_id", "status", "effective", F.col("name").alias("medication"), "dose_value",
        "dose_unit", "dose_code", F.lit(R.UCUM).alias("dose_system"),
        F.concat(plain_decimal_text(F.col("dose_value")), F.lit(" "), F.col("dose_unit"), F.lit(" at "),
                 F.col("dosage_time")).alias("dosage_text"),
        F.concat(F.lit("Patient/"), F.col("patient_id")).alias("subject"))


def map_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = R.with_fhir_columns(R.daily_resources(_records(spark, tables_dir))).where(
        F.col("resource_type") == "Observation")
    return r.select("record_path", "resource_id", "status", "code", "display", "effective", "value", "unit",
                    "unit_code", F.concat(F.lit("Patient/"), F.col("patient_id")).alias("subject"))


def daily_bundle_rows(records: DataFrame) -> DataFrame:
    return R.with_fhir_columns(R.daily_resources(records))


def weekly_bundle_rows(records: DataFrame) -> DataFrame:
    return R.with_fhir_columns(R.weekly_resources(records))


def export_daily_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = daily_bundle_rows(_records(spark, tables_dir))
    return r.select("bundle_id", "entry_pos", "full_url", "request_url", "resource_type", "resource_id", "status",
                    "subject_reference", "effective", "code", "value", "unit_code")


def export_weekly_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = weekly_bundle_rows(_records(spark, tables_dir))
    return r.select("bundle_id", "entry_pos", "full_url", "resource_type", "resource_id", "status", "effective",
                    "code", "value", "unit_code")


def _weekly(spark: SparkSession, tables_dir: str):
    """Weekly records validated once, their windows, and the analysis of their built bundles (materialized)."""
    records = _records(spark, tables_dir)
    checked = materialize(R.checked_records(records, "weekly"))
    windows = materialize(W.weekly_windows(records, checked))
    return records, windows, materialize(W.weekly_analysis(records, checked))


def window_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, windows, analyzed = _weekly(spark, tables_dir)
    return W.window_completeness(windows, analyzed)


def missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, windows, analyzed = _weekly(spark, tables_dir)
    return W.missing_days(windows, analyzed)


def weekly_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, windows, analyzed = _weekly(spark, tables_dir)
    return W.weekly_readiness(records, analyzed, windows)


def render_weekly_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, windows, analyzed = _weekly(spark, tables_dir)
    return W.render_weekly_statements(W.weekly_readiness(records, analyzed, windows), analyzed)


def weekly_grounded_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, windows, analyzed = _weekly(spark, tables_dir)
    readiness = materialize(W.weekly_readiness(records, analyzed, windows))
    return W.weekly_grounded_summary(records, analyzed, windows, readiness, keep=materialize)


def _daily_artifacts(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = daily_bundle_rows(records)
    bodies = R.bundle_json(rows)
    return A.artifact_rows(rows, bodies), bodies


def export_canonical_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _daily_artifacts(_records(spark, tables_dir))[0]


def build_manifests(spark: SparkSession, tables_dir: str) -> DataFrame:
    artifacts, bodies = _daily_artifacts(_records(spark, tables_dir))
    readiness = B.bundle_readiness(B.analyze_entries(B.bundle_entries(bodies)), bodies)
    return A.build_manifests(artifacts, readiness)


def replace_artifact_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    artifacts, _ = _daily_artifacts(_records(spark, tables_dir))
    return A.replace_artifact_set(artifacts, f"{run_dir(spark, 'replace_artifact_set')}/artifacts")


def export_weekly_job(records: DataFrame, out_dir: str) -> DataFrame:
    """Store bundle, facts and summary of every valid weekly record, then its manifest; return the manifests.

    Each week has a folder of its own, ``out_dir/record_path=<path>``, with one folder per file name. Exporting a record
    again replaces its files and touches no other week. A week that stopped halfway has no manifest, or one whose
    digests don't fit.
    """
    checked = materialize(R.checked_records(records, "weekly"))
    windows = materialize(W.weekly_windows(records, checked))
    resources = materialize(R.with_fhir_columns(R.weekly_resources(records, checked)))
    bodies = materialize(R.bundle_json(resources))
    analyzed = materialize(B.analyze_entries(B.bundle_entries(bodies.select(F.col("record_path").alias("bundle_id"), "body"))))
    readiness = materialize(W.weekly_readiness(records, analyzed, windows))
    summary = W.weekly_grounded_summary(records, analyzed, windows, readiness, keep=materialize)

    types = resources.groupBy("record_path", "resource_type").count().groupBy("record_path").agg(
        F.sum("count").alias("resource_count"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("resource_type", "count")))).alias("type_counts"))
    facts = B.citable_facts(analyzed).groupBy(F.col("bundle_id").alias("record_path")).agg(
        F.array_sort(F.collect_list(F.struct("fact_id", "kind", "label", "status", "numbers"))).alias("facts"))
    weeks = bodies.join(types, "record_path").join(readiness, "record_path").join(facts, "record_path", "left") \
        .join(summary.select("record_path", F.col("verdict").alias("summary_status"), "errors", "texts", "citations"), "record_path", "left")
    statements = F.arrays_zip(F.col("texts").alias("text"), F.col("citations").alias("fact_ids"))
    contents = {
        "fact-bundle.json": F.to_json(F.struct("status", "window_start", "window_end", "missing_dates", "gap_cells", "corrections", "facts")),
        "weekly-summary.json": F.to_json(F.struct(F.col("summary_status").alias("status"), "errors", statements.alias("statements"))),
    }
    files = F.array(F.struct(F.concat(F.lit("bundle-"), F.col("bundle_id"), F.lit(".json")).alias("name"), F.col("body").alias("content")),
                    *[F.struct(F.lit(name).alias("name"), text.alias("content")) for name, text in contents.items()])
    weeks = materialize(weeks.select(
        "record_path", "bundle_id", "resource_count", "type_counts", (F.col("event_facts") + F.col("aggregate_facts")).alias("fact_count"),
        F.col("status").alias("fact_bundle_status"), "summary_status", files.alias("artifacts")))
    if weeks.isEmpty():
        digests = weeks.select("record_path", F.lit(None).cast("array<string>").alias("files"), F.lit(None).cast("map<string,string>").alias("digests"))
    else:
        artifacts = weeks.select("record_path", F.inline("artifacts"))
        digests = A.write_files(artifacts, "record_path", out_dir).groupBy("record_path").agg(
            F.array_sort(F.collect_list("name")).alias("files"),
            F.map_from_entries(F.array_sort(F.collect_list(F.struct("name", "sha256")))).alias("digests"))
    manifests = materialize(weeks.drop("artifacts").join(digests, "record_path"))
    if not manifests.isEmpty():
        A.write_files(manifests.select("record_path", F.lit("manifest.json").alias("name"), F.to_json(F.struct("*")).alias("content")),
                      "record_path", out_dir)
    return manifests


def export_weekly_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_weekly_job(_records(spark, tables_dir), run_dir(spark, "export_weekly_dataset"))
