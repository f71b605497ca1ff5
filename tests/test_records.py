import datetime as dt
import json
import uuid
from kinlog.operators import bundles as B
from kinlog.operators import records as R

T0 = dt.datetime(2035, 1, 1, tzinfo=dt.timezone.utc)
SCHEMA = "record_path string, received_at timestamp, body string"


def _daily(**over):
    # A made-up one-day care record for the test.
    rec = {"schema_version": "care-record-daily-v1", "classification": "synthetic", "recorded_date": "2035-01-15",
           "timezone": "+09:00", "patient": {"id": "synthetic-patient-9", "identifier": "temp-9"},
           "medications": [{"id": "synthetic-med-1", "name": " levodopa ", "scheduled_time": "07:00", "taken": True,
                            "dose": {"value": 100.0, "unit": "mg", "ucum_code": "mg"}},
                           {"id": "synthetic-med-2", "name": "melatonin", "scheduled_time": "21:30", "taken": False,
                            "dose": {"value": 2.5, "unit": "mg", "ucum_code": "mg"}}],
           "observations": [{"id": "synthetic-obs-1", "kind": "body-temperature", "effective_time": "08:00",
                             "value": 36.6}],
           "care_plan": {"id": "synthetic-plan-1", "status": "active", "intent": "plan", "title": "Daily log",
                         "description": "Record doses.", "start": "2035-01-15", "end": "2035-01-15",
                         "activity": "daily logging"}}
    rec.update(over)
    return rec


def test_daily_record_validation_rules(spark):
    bad = _daily(classification="real", medications=[{"id": "med-1", "name": " ", "scheduled_time": "7",
                                                      "taken": "yes", "dose": {"value": 0, "unit": "mg",
                                                                               "ucum_code": "mg"}}],
                 observations=[{"id": "synthetic-o", "kind": "weight", "effective_time": "08:00", "value": True}])
    bad["care_plan"] = dict(bad["care_plan"], start="2035-01-16")
    rows = [("records/p/daily/good.json", T0, json.dumps(_daily())), ("records/p/daily/bad.json", T0, json.dumps(bad)),
            ("records/p/daily/list.json", T0, "[1, 2]")]
    got = sorted((r.record_path.split("/")[-1], r.rule, r.path) for r in
                 R.validate_records(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == sorted([
        ("bad.json", "classification", "classification"), ("bad.json", "id-prefix", "medications[0].id"),
        ("bad.json", "text", "medications[0].name"), ("bad.json", "taken", "medications[0].taken"),
        ("bad.json", "dose", "medications[0].dose.value"), ("bad.json", "time", "medications[0].scheduled_time"),
        ("bad.json", "kind", "observations[0].kind"), ("bad.json", "value", "observations[0].value"),
        ("bad.json", "period", "care_plan.period"), ("list.json", "not-object", None)])


def test_daily_bundle_content(spark):
    df = spark.createDataFrame([("records/p/daily/good.json", T0, json.dumps(_daily()))], SCHEMA)
    rows = R.with_fhir_columns(R.daily_resources(df)).orderBy("entry_pos").collect()
    assert [r.resource_type for r in rows] == ["Patient", "MedicationStatement", "MedicationStatement",
                                               "Observation", "CarePlan"]
    patient_url = "urn:uuid:" + str(uuid.uuid5(uuid.NAMESPACE_URL, "https://example.org/fhir/Patient/synthetic-patient-9"))
    assert rows[0].full_url == patient_url and rows[0].subject_reference is None
    assert all(r.subject_reference == patient_url for r in rows[1:])
    assert rows[1].status == "completed" and rows[2].status == "not-taken"
    assert rows[1].effective == "2035-01-15T07:00:00+09:00" and rows[1].code == "levodopa"
    assert (rows[3].code, rows[3].unit_code, rows[3].value) == ("8310-5", "Cel", 36.6)
    med = json.loads(rows[2].resource_json)
    assert med["dosage"][0]["text"] == "2.5 mg at 21:30"
    body = R.bundle_json(R.with_fhir_columns(R.daily_resources(df)))
    analyzed = B.analyze_entries(B.bundle_entries(body))
    assert B.bundle_readiness(analyzed, body).first().status == "ready"


def _weekly(days):
    # A made-up weekly record for the test.
    return {"schema_version": "care-record-weekly-v1", "classification": "synthetic", "timezone": "+09:00",
            "patient": {"id": "synthetic-patient-9", "identifier": "temp-9"},
            "analysis_window": {"start": "2035-01-01", "end": "2035-01-07"},
            "medication_schedule": [{"slot": "morning", "name": "levodopa", "scheduled_time": "07:00",
                                     "dose": {"value": 100.0, "unit": "mg", "ucum_code": "mg"}}],
            "observation_schedule": [{"kind": "body-temperature", "effective_time": "08:00"}],
            "days": days, "care_plan": {"id": "synthetic-plan-w", "status": "active", "intent": "plan",
                                        "title": "Week", "description": "d", "start": "2035-01-01",
                                        "end": "2035-01-07", "activity": "a"},
            "material_corrections": ["c1"]}


def _day(i, taken=True, value=36.5):
    return {"date": f"2035-01-0{i}", "taken": {"morning": taken}, "observation_values": {"body-temperature": value}}
