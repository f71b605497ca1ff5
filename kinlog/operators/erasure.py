"""Consent withdrawal: impact dry run, log rewrite behind a gate, pseudonym removal, erasure proof."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlog.functions import jsonv
from kinlog.operators.care_events import export_care_events
from kinlog.operators.ingest import decoded_key


def _requests(spark, patient_ids: list[str]) -> DataFrame:
    return spark.createDataFrame([(p,) for p in patient_ids], "patient_id string")


def withdrawal_impact(logs: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per subject: whether any log matches, and how many days and source items a withdrawal removes."""
    items = F.aggregate(
        F.coalesce(F.col("days"), F.array()),
        F.lit(0).cast("bigint"),
        lambda acc, d: acc + F.greatest(F.size(d["bowelMovements"]), F.lit(0)).cast("bigint")
        + F.greatest(F.size(d["movicol"]), F.lit(0)).cast("bigint"),
    )
    per_log = logs.select(F.col("patientId").alias("patient_id"),
                          F.greatest(F.size("days"), F.lit(0)).cast("bigint").alias("_days"),
                          items.alias("_items"))
    agg = per_log.groupBy("patient_id").agg(F.sum("_days").alias("days"), F.sum("_items").alias("items"))
    return subjects.select("patient_id").distinct().join(agg, "patient_id", "left").select(
        "patient_id", F.col("days").isNotNull().alias("matched"),
        F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"))


def _synthetic(c: Column) -> Column:
    return F.coalesce(F.lower(c).contains("synthetic"), F.lit(False))


def withdrawal_allowed(logs: DataFrame, patient_ids: list[str], enable: bool, allow_nonsynthetic: bool) -> DataFrame:
    """Per requested patient: whether the gate lets the withdrawal proceed.

    Needs ``enable``; without ``allow_nonsynthetic`` every log of the patient
    must be marked synthetic in its patient, team or source.
    """
    req = _requests(logs.sparkSession, patient_ids)
    marks = logs.select(F.col("patientId").alias("patient_id"),
                        (_synthetic(F.col("patientId")) | _synthetic(F.col("careTeamId"))
                         | _synthetic(F.col("source"))).alias("_syn"))
    all_syn = marks.groupBy("patient_id").agg(F.bool_and("_syn").alias("_all_syn"))
    ok = F.lit(enable) & (F.lit(allow_nonsynthetic) | F.coalesce(F.col("_all_syn"), F.lit(True)))
    return req.join(all_syn, "patient_id", "left").select("patient_id", ok.alias("allowed"))


def withdraw_logs(logs: DataFrame, allowed: DataFrame) -> DataFrame:
    """Logs with the days of allowed patients emptied and ``withdrawn`` set; all other logs unchanged."""
    a = allowed.where("allowed").select(F.col("patient_id").alias("patientId"), F.lit(True).alias("withdrawn"))
    j = logs.join(a, "patientId", "left")
    w = F.coalesce(F.col("withdrawn"), F.lit(False))
    cols = [F.when(w, F.array().cast(logs.schema["days"].dataType)).otherwise(F.col("days")).alias("days")
            if c == "days" else F.col(c) for c in logs.columns]
    return j.select(*cols, w.alias("withdrawn"))


def drop_pseudonyms(subjects: DataFrame, patient_ids: list[str]) -> tuple[DataFrame, DataFrame]:
    """(remaining map, report): the map without withdrawn patients, and per request whether a mapping existed."""
    req = _requests(subjects.sparkSession, patient_ids)
    mapped = subjects.where(F.col("pseudonym").isNotNull()).select("patient_id", "pseudonym")
    remaining = mapped.join(req, "patient_id", "left_anti")
    report = req.join(mapped.select("patient_id", F.lit(True).alias("found")).distinct(), "patient_id", "left") \
        .select("patient_id", F.coalesce("found", F.lit(False)).alias("found"))
    return remaining, report


def verify_erasure(withdrawn_logs: DataFrame, patient_ids: list[str]) -> DataFrame:
    """Events still exported for the withdrawn patients; a correct withdrawal leaves none."""
    req = _requests(withdrawn_logs.sparkSession, patient_ids)
    events = export_care_events(withdrawn_logs.drop("withdrawn") if "withdrawn" in withdrawn_logs.columns
                                else withdrawn_logs)
    return events.join(req, "patient_id", "left_semi").select("event_id", "patient_id")


def ownership(subject_id: int | None, patient_id: str | None) -> dict[str, Column]:
    """Per stored table: whether a row belongs to the person. All comparisons are exact, and NULL means no."""
    subject, patient = F.lit(subject_id).cast("bigint"), F.lit(patient_id).cast("string")
    own_row = F.col("subject_id") == subject
    own_path = lambda c: F.array_contains(F.split(c, "/", -1), patient)
    folder = F.concat(F.lit("incoming/"), subject.cast("string"), F.lit("/"))
    own_key = lambda key: key.startswith(folder) | key.startswith(F.concat(F.lit("review/"), folder))
    event = jsonv.as_object(jsonv.parse(F.col("body")))
    return {
        "care_subjects": own_row, "sensor_payloads": own_row, "telemetry_history": own_row, "ledger_rows": own_row,
        "ocr_documents": own_key(F.col("doc_key")),
        "object_tags": own_key(F.col("object_key")),
        "intake_notices": F.exists("records", lambda r: F.coalesce(own_key(decoded_key(r["s3"]["object"]["key"])), F.lit(False))),
        "care_logs": F.col("patientId") == patient,
        "care_events": jsonv.text_of(F.element_at(event, F.lit("patientId"))) == patient,
        "care_records": own_path(F.col("record_path")),
        "fhir_bundles": own_path(F.col("bundle_path")),
        "derived_bundles": own_path(F.col("derived_path")),
    }
