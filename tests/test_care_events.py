import datetime as dt
import hashlib
import json

from kinlog.operators import care_events as C
from kinlog.operators import erasure as E

T0 = dt.datetime(2035, 1, 1, tzinfo=dt.timezone.utc)
LOG_SCHEMA = ("log_id bigint, patientId string, careTeamId string, source string, exported_at timestamp, "
              "days array<struct<date:string, bowelMovements:array<struct<time:string, bristol:int, volumeMl:int>>, "
              "movicol:array<struct<time:string, doseSachets:int>>>>")


def _logs(spark):
    # Made-up diary logs for the test.
    days = [("2035-01-01", [("06:45", 4, 100), ("12:00", None, None)], [("09:00", None)]),
            ("2035-01-02", [], None),
            ("2035-01-02", None, [("10:00", 2)])]
    return spark.createDataFrame([(1, "synthetic-p1", "team-1", "bowel-diary", T0, days),
                                  (2, "real-p2", "team-2", "home-app", T0, [("2035-01-03", None, None)])], LOG_SCHEMA)


def test_export_events(spark):
    ev = C.export_care_events(_logs(spark)).collect()
    p1 = [e for e in ev if e.patient_id == "synthetic-p1"]
    assert len(p1) == 6
    kinds = sorted((e.source_record_id, e.missingness) for e in p1)
    assert kinds == [("2035-01-01#bm0", "observed"), ("2035-01-01#bm1", "observed"), ("2035-01-01#movi0", "observed"),
                     ("2035-01-02#bm-none", "confirmed_none"), ("2035-01-02#bm-none", "confirmed_none"),
                     ("2035-01-02#movi0", "observed")]
    first = next(e for e in p1 if e.source_record_id == "2035-01-01#bm0")
    assert first.event_id == "gp-" + hashlib.sha1(b"bowel-diary|synthetic-p1|2035-01-01#bm0").hexdigest()[:12]
    assert first.occurred_at == "2035-01-01T06:45:00+09:00" and first.bristol == 4
    assert next(e for e in p1 if e.source_record_id == "2035-01-01#movi0").dose_sachets == 1


def _body(**over):
    body = {"schemaVersion": "care-event/v1", "eventId": "gp-1", "eventType": "bowel_movement", "source": "s",
            "patientId": "p1", "careTeamId": "t", "occurredAt": "2035-01-01T06:00:00+09:00",
            "recordedAt": "2035-01-01T06:00:00+09:00", "localDate": "2035-01-01", "payload": {},
            "missingness": "observed", "consentScope": "care_support", "exportVersion": "1",
            "provenance": {"source": "s", "sourceRecordId": "r", "recordedAt": "x", "exportedAt": "y",
                           "transformVersion": "v"}}
    for k, v in over.items():
        if v is None:
            body.pop(k, None)
        else:
            body[k] = v
    return json.dumps(body)


def test_validation_reports_each_violation(spark):
    rows = [(1, T0, _body()), (2, T0, "[1]"), (3, T0, _body(eventType="Bowel_movement", extra=1)),
            (4, T0, _body(localDate="2035/01/01", payload="x", missingness=None)),
            (5, T0, _body(provenance={"source": "s"}, correction={"status": "maybe"})), (6, T0, "{broken")]
    df = spark.createDataFrame(rows, "event_row_id bigint, received_at timestamp, body string")
    got = sorted((r.event_row_id, r.rule, r.field) for r in C.validate_care_events(df).collect())
    assert got == [(2, "not-object", None), (3, "bad-enum", "eventType"), (3, "unknown-key", "extra"),
                   (4, "bad-date", "localDate"), (4, "bad-payload", "payload"), (4, "missing-key", "missingness"),
                   (5, "bad-enum", "correction.status"), (5, "bad-provenance", "provenance"), (6, "not-object", None)]


def test_import_keeps_none_apart_from_missing(spark):
    rows = [(1, T0, _body(eventId="a", localDate="2035-01-01")),
            (2, T0, _body(eventId="a", localDate="2035-01-01")),
            (3, T0, _body(eventId="b", localDate="2035-01-02", missingness="confirmed_none")),
            (4, T0, _body(eventId="c", localDate="2035-01-03", eventType="movicol_taken", payload={"doseSachets": 2.7})),
            (5, T0, _body(eventId="d", localDate="2035-01-03", eventType="movicol_taken", payload={})),
            (6, T0, _body(eventId="e", localDate="2035-01-04", eventType="weather_observed"))]
    df = spark.createDataFrame(rows, "event_row_id bigint, received_at timestamp, body string")
    got = {str(r.local_date): (r.Bowel, r.Movi) for r in C.import_care_events(df).collect()}
    assert got == {"2035-01-01": (1, None), "2035-01-02": (0, None), "2035-01-03": (None, 2),
                   "2035-01-04": (None, None)}


def test_corrections_and_consent(spark):
    rows = [(1, T0, _body(eventId="a", consentScope="research_aggregate")),
            (2, T0, _body(eventId="b", consentScope="research_aggregate",
                          correction={"status": "corrected", "supersedesEventId": "a"})),
            (3, T0, _body(eventId="c", consentScope="research_aggregate",
                          correction={"status": "voided", "supersedesEventId": "b"})),
            (4, T0, _body(eventId="d", consentScope="none")),
            (5, T0, _body(eventId="e", consentScope="care_support"))]
    df = spark.createDataFrame(rows, "event_row_id bigint, received_at timestamp, body string")
    assert sorted(r.event_id for r in C.apply_corrections_and_consent(df).collect()) == []
    assert sorted(r.event_id for r in C.apply_corrections_and_consent(df, "care_support").collect()) == ["e"]


def test_withdrawal_gate_and_erasure(spark):
    logs = _logs(spark)
    subjects = spark.createDataFrame([("synthetic-p1", "gp-x"), ("real-p2", None), ("p3", "gp-z")],
                                     "patient_id string, pseudonym string")
    refused = E.withdrawal_allowed(logs, ["real-p2"], enable=True, allow_nonsynthetic=False).first()
    assert refused.allowed is False
    assert E.withdrawal_allowed(logs, ["synthetic-p1"], enable=False, allow_nonsynthetic=True).first().allowed is False
    allowed = E.withdrawal_allowed(logs, ["synthetic-p1"], enable=True, allow_nonsynthetic=False)
    out = E.withdraw_logs(logs, allowed)
    assert {r.log_id: (r.withdrawn, len(r.days)) for r in out.collect()} == {1: (True, 0), 2: (False, 1)}
    assert E.verify_erasure(out, ["synthetic-p1"]).count() == 0
    remaining, report = E.drop_pseudonyms(subjects, ["synthetic-p1", "real-p2"])
    assert [r.patient_id for r in remaining.collect()] == ["p3"]
    assert {r.patient_id: r.found for r in report.collect()} == {"synthetic-p1": True, "real-p2": False}
    impact = {r.patient_id: (r.matched, r.days, r.items) for r in E.withdrawal_impact(logs, subjects).collect()}
    assert impact == {"synthetic-p1": (True, 3, 4), "real-p2": (True, 1, 0), "p3": (False, 0, 0)}


def test_review_sample_bounds(spark):
    import math
    paths = [f"records/p{i % 3}/daily/{i}.json" for i in range(250)]
    df = spark.createDataFrame([(p, T0, "{}") for p in paths], "record_path string, received_at timestamp, body string")
    got = C.review_sample(df).collect()
    for pid in ("p0", "p1", "p2"):
        mine = sorted(p for p in paths if p.split("/")[1] == pid)
        k = min(20, max(1, math.ceil(0.1 * len(mine))))
        expected = sorted(mine, key=lambda p: hashlib.sha256(p.encode()).hexdigest())[:k]
        assert sorted((r.rank, r.record_path) for r in got if r.patient_id == pid) == list(enumerate(expected, 1))
