"""Whole jobs run twice, deep and large JSON documents, and rules on single invented rows."""

import json
import os

import pytest
from pyspark.sql import functions as F

from kinlog.functions import dates
from kinlog.operators import care_events, ledger
from kinlog.plans import care_events as care_jobs
from kinlog.sources import LEDGER_COLUMNS, read_table


def test_offset_time_without_seconds(spark):
    df = spark.createDataFrame([("2035-01-01T10:00+09:00",), ("2035-01-01T01:00Z",), ("2035-01-01T10:00:00+09:00",)], "t string")
    assert {str(r[0]) for r in df.select(dates.parse_local_timestamp(F.col("t")).cast("string")).collect()} == {"2035-01-01 10:00:00"}


def test_changed_ledger_header_is_reported(spark, tiny):
    rows, subjects = read_table(spark, tiny, "ledger_rows"), read_table(spark, tiny, "care_subjects")
    checks = lambda stored: {r.check for r in ledger.audit_ledger(rows, subjects, stored).collect()}
    assert "header-mismatch" in checks(rows.withColumnRenamed("Bowel", "Bowels"))
    assert "header-mismatch" not in checks(rows)


@pytest.fixture(scope="module")
def event():
    # An invented care event.
    return {"schemaVersion": "care-event/v1", "eventId": "e1", "eventType": "weather_observed", "source": "s", "patientId": "p", "careTeamId": "t",
            "occurredAt": "x", "recordedAt": "x", "localDate": "2035-01-02", "payload": {}, "missingness": "observed", "consentScope": "none", "exportVersion": "1",
            "provenance": dict.fromkeys(["source", "sourceRecordId", "recordedAt", "exportedAt", "transformVersion"], "x")}


def test_correction_without_status_and_latest_delivery(spark, event):
    body = json.dumps(event | {"correction": {"supersedesEventId": "e0"}})
    rows = [(i, f"2035-01-0{d} 00:00:00", body) for i, d in ((1, 3), (2, 5), (3, 4))]
    events = spark.createDataFrame(rows, "event_row_id long, t string, body string").select("event_row_id", F.to_timestamp("t").alias("received_at"), "body")
    assert care_events.validate_care_events(events).isEmpty()
    assert [str(r.received_at) for r in care_events.accepted_events(events).collect()] == ["2035-01-05 00:00:00"]


def test_unrecorded_values_keep_the_ledger(spark, event, tmp_path):
    events = spark.createDataFrame([(1, json.dumps(event)), (2, json.dumps(event | {"eventId": "e2", "localDate": "2035-01-09"}))], "event_row_id long, body string")
    blank = dict.fromkeys(LEDGER_COLUMNS, "") | {"Date": "2035-01-02", "Bowel": "2", "Movi": "1"}
    book = spark.createDataFrame([(5, 77, *blank.values())], f"subject_id long, row_id long, {', '.join(f'{c} string' for c in blank)}")
    subjects = spark.createDataFrame([(5, "p")], "subject_id long, patient_id string")
    care_jobs.import_events_job(events.withColumn("received_at", F.current_timestamp()), subjects, book, str(tmp_path))
    rows = {r.Date: r for r in spark.read.parquet(os.path.join(tmp_path, "ledger")).collect()}
    assert (rows["2035-01-02"].Bowel, rows["2035-01-02"].Movi, rows["2035-01-02"].row_id) == ("2", "1", 77)
    assert rows["2035-01-09"].row_id is not None


def test_one_line_for_each_event_of_overlapping_exports(spark, tiny, tmp_path):
    logs = read_table(spark, tiny, "care_logs").limit(1)
    both = logs.union(logs.withColumn("log_id", F.col("log_id") + 10**9).select(logs.columns))
    events = care_jobs.export_events_job(both, str(tmp_path))
    assert spark.read.text(f"{tmp_path}/events").count() == events.count()
