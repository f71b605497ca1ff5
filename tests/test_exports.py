"""Jobs that publish, store or erase data: what they leave out, write and replace."""

import datetime as dt
import glob
import hashlib
import json
import os

from pyspark.sql import functions as F
from kinlog.operators import erasure as E
from kinlog.plans import care_events as PC
from kinlog.plans import records as PR
from kinlog.plans import screening as PS
from kinlog.session import materialize
from kinlog.sources.tables import table_path

T0 = dt.datetime(2035, 1, 1, tzinfo=dt.timezone.utc)


def test_release_with_a_finding_is_held(spark, tmp_path):
    # Made-up credential-shaped strings for the test; none is a real key.
    key = "AKIA" + "ABCDEFGHIJKLMNOP"
    rows = [(1, "a", "private/x.txt", key), (2, "a", "notes.md", f"{key} {key}\nconfidential\npricing strategy, cap table"),
            (3, "b", "notes.md", "cap table check-public-repo: allow"), (4, "b", "nul.md", f"\0{key}"), (5, "b", "none.md", None),
            (6, "b", "empty.md", ""), (7, "c", "allowed.md", f"cap table {key} check-public-repo: allow")]
    files = spark.createDataFrame(rows, "file_id bigint, release_id string, path string, content string")
    got = sorted(tuple(r) for r in PS.screen_release_job(files, str(tmp_path)).collect())
    assert got == [(1, "a", "closed area"), (2, "a", "AWS access key"), (2, "a", "business-strategy content"),
                   (2, "a", "private classification marker"), (7, "c", "AWS access key")]
    assert dict(map(tuple, spark.read.parquet(f"{tmp_path}/verdicts").collect())) == {"a": "held", "b": "clear", "c": "held"}


def _event(i, patient, **other):
    # A made-up care event for the test.
    origin = {"source": "s", "sourceRecordId": "r", "recordedAt": "x", "exportedAt": "y", "transformVersion": "v"}
    body = {"schemaVersion": "care-event/v1", "eventId": f"e{i}", "eventType": "bowel_movement", "source": "s", "patientId": patient,
            "careTeamId": "t", "occurredAt": "2035-01-01T06:00:00+09:00", "recordedAt": "2035-01-01T06:00:00+09:00",
            "localDate": "2035-01-01", "payload": {}, "missingness": "observed", "consentScope": "research_aggregate",
            "exportVersion": "1", "provenance": origin}
    return i, T0, json.dumps(body | other)


def test_research_release_names_nobody_ambiguously(spark, tmp_path):
    people = [("p1", "n1"), ("p1", "n1"), ("p2", " "), ("p3", "n3"), ("p3", "n33"), ("p4", "n4"), ("p5", "n4"), ("p6", "n33"), ("p7", None)]
    subjects = spark.createDataFrame(people, "patient_id string, pseudonym string")
    events = [_event(i, f"p{i}") for i in range(1, 9)]
    events += [_event(1, "p1"), _event(9, "p1"), _event(10, "p1", consentScope="care_support")]
    released = PC.research_release_job(spark.createDataFrame(events, "event_row_id bigint, received_at timestamp, body string"),
                                       subjects, str(tmp_path)).collect()
    assert [tuple(r) for r in released] == [("n1", "2035-01-01", "bowel_movement", "observed", 2)]
    assert spark.read.parquet(f"{tmp_path}/log").first().asDict() == {"released": 2, "left_out": 7}


def test_rows_of_a_person(spark):
    own = E.ownership(7, "p7")
    count = lambda name, values, kind: spark.createDataFrame([(v,) for v in values], kind).where(own[name]).count()
    assert count("ocr_documents", ["incoming/7/a", "review/incoming/7/a", "incoming/70/a", "x/incoming/7/a", None], "doc_key string") == 2
    assert count("care_records", ["records/p7/daily/a", "records/p77/daily/a", "records/P7/a", None], "record_path string") == 1
    assert count("care_events", ['{"patientId": "p7"}', '{"x": {"patientId": "p7"}}', '["p7"]', "{", None], "body string") == 1
    notices = [[None, "incoming%2F7%2Fa+b"], ["incoming/8/a"], None, [None]]
    notices = [keys and [(((key,),),) for key in keys] for keys in notices]
    assert count("intake_notices", notices, "records array<struct<s3:struct<object:struct<key:string>>>>") == 1


def test_erasure_keeps_other_people_and_leaves_no_copies(spark, tiny, tmp_path):
    copy = materialize(spark.range(3))
    files = copy.inputFiles()
    first = PC.erase_subject_job(spark, tiny, None, f"{tmp_path}/1").collect()
    subject = spark.read.parquet(f"{tmp_path}/1/completed").first().subject_id
    patient = spark.read.parquet(table_path(tiny, "care_subjects")).where(F.col("subject_id") == subject).first().patient_id
    assert len(first) == 12 and sum(r.removed for r in first) > 0
    assert not any(os.path.exists(f.removeprefix("file://")) for f in files)
    for r in first:
        before, after = (spark.read.parquet(table_path(d, r.table_name)) for d in (tiny, f"{tmp_path}/1/tables"))
        assert before.count() == r.removed + r.kept and after.schema == before.schema
        mine = E.ownership(subject, patient)[r.table_name]
        digest = lambda df: df.select(F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38,0)"))).first()[0]
        assert digest(after) == digest(before.where(~F.coalesce(mine, F.lit(False))))
    again = PC.erase_subject_job(spark, f"{tmp_path}/1/tables", subject, f"{tmp_path}/2").collect()
    assert [(r.table_name, r.removed, r.kept) for r in again] == [(r.table_name, 0, r.kept) for r in first]


def test_weekly_dataset_fits_its_manifest(spark, tmp_path):
    # Made-up weekly records for the test; the second one is invalid.
    day = lambda i: {"date": f"2035-01-0{i}", "taken": {"morning": True}, "observation_values": {"body-temperature": 36.5}}
    week = {"schema_version": "care-record-weekly-v1", "classification": "synthetic", "timezone": "+09:00",
            "patient": {"id": "synthetic-patient-9", "identifier": "temp-9"}, "analysis_window": {"start": "2035-01-01", "end": "2035-01-07"},
            "medication_schedule": [{"slot": "morning", "name": "levodopa", "scheduled_time": "07:00",
                                     "dose": {"value": 100.0, "unit": "mg", "ucum_code": "mg"}}],
            "observation_schedule": [{"kind": "body-temperature", "effective_time": "08:00"}], "days": [day(i) for i in range(1, 8)],
            "care_plan": {"id": "synthetic-plan-w", "status": "active", "intent": "plan", "title": "Week", "description": "d",
                          "start": "2035-01-01", "end": "2035-01-07", "activity": "a"}, "material_corrections": []}
    rows = [("records/p/weekly/a.json", T0, json.dumps(week)), ("records/p/weekly/b.json", T0, json.dumps(week | {"schema_version": "x"}))]
    records = spark.createDataFrame(rows, "record_path string, received_at timestamp, body string")
    (m,) = PR.export_weekly_job(records, f"{tmp_path}/out").collect()
    assert (m.record_path, m.resource_count, m.fact_count, m.fact_bundle_status) == ("records/p/weekly/a.json", 16, 16, "ready")
    assert m.type_counts == {"Patient": 1, "MedicationStatement": 7, "Observation": 7, "CarePlan": 1}
    files = {f.split("/name=")[1].split("/")[0]: open(f, "rb").read() for f in glob.glob(f"{tmp_path}/out/*/*/*.txt")}
    manifest = json.loads(files.pop("manifest.json"))
    assert m.files == sorted(files) == ["bundle-synthetic-patient-9-week-2035-01-01.json", "fact-bundle.json", "weekly-summary.json"]
    assert m.digests == manifest["digests"] == {name: hashlib.sha256(content).hexdigest() for name, content in files.items()}
    assert len(json.loads(files["fact-bundle.json"])["facts"]) == 16 and len(json.loads(files["weekly-summary.json"])["statements"]) == 2
