import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from kinlog.operators import bundles as B
from kinlog.operators import overlays as O
from kinlog.plans import overlays, readiness
from kinlog.sources.tables import SCHEMAS

TAG = {"system": "https://example.org/fhir/CodeSystem/data-classification", "code": "synthetic"}


def _resources():
    res = [{"resourceType": "Patient", "id": "synthetic-p", "meta": {"tag": [TAG]},
            "identifier": [{"use": "temp", "value": "temp-1"}]}]
    for i in range(14):
        res.append({"resourceType": "MedicationStatement", "id": f"synthetic-m{i}", "meta": {"tag": [TAG]},
                    "status": "completed", "subject": {"reference": "Patient/synthetic-p"}})
        res.append({"resourceType": "Observation", "id": f"synthetic-o{i}", "meta": {"tag": [TAG]}, "status": "final",
                    "category": [{"coding": [{"system": "http://terminology.hl7.org/CodeSystem/observation-category",
                                              "code": "vital-signs"}]}], "valueQuantity": {"value": 36.5}})
    res.append({"resourceType": "CarePlan", "id": "synthetic-c", "meta": {"tag": [TAG]}, "status": "active"})
    return res


def _bundle(resources, bid="b1"):
    return {"resourceType": "Bundle", "id": bid, "type": "transaction", "entry": [
        {"fullUrl": f"urn:uuid:{i}", "resource": r, "request": {"method": "PUT", "url": f"{r['resourceType']}/{r['id']}"}}
        for i, r in enumerate(resources)]}


def _frame(spark, rows):
    full = [(f"bundles/{b}.json", b, dt.datetime(2035, 1, 1), body, resp, rb, []) for b, body, resp, rb in rows]
    return spark.createDataFrame(full, SCHEMAS["fhir_bundles"])


def test_overlays_profile_only_and_keep_content(spark):
    profiled = _resources()
    profiled[0] = dict(profiled[0], meta={"tag": [TAG], "profile": ["x"]})
    df = _frame(spark, [("b1", json.dumps(_bundle(_resources())), None, None),
                        ("b2", json.dumps(_bundle(profiled, "b2")), None, None),
                        ("b3", json.dumps(_bundle(_resources()[:10], "b3")), None, None)])
    entries = B.bundle_entries(df)
    problems = {(r.bundle_id, r.rule) for r in O.validate_overlay_source(df, entries).collect()}
    assert ("b2", "already-profiled") in problems and ("b3", "type-count") in problems
    assert not any(b == "b1" for b, _ in problems)
    sources = O.eligible_sources(df, entries)
    nz = O.apply_overlay(sources, O.NZ_BASE)
    rows = {r.entry_pos: r for r in O.nz_overlay_rows(nz).collect()}
    assert len(rows) == 30 and all(r.unchanged for r in rows.values())
    assert rows[0].profile.endswith("NzPatient") and rows[1].profile.endswith("NzMedicationStatement")
    assert rows[2].profile is None and rows[0].derived_bundle_id == "b1-nzbase"
    jp = {r.entry_pos: r for r in O.jp_overlay_rows(O.apply_overlay(sources, O.JP_CORE)).collect()}
    assert jp[2].n_categories == 2 and jp[2].first_category_system == O.JP_CATEGORY_SYSTEM
    assert O.validate_overlay(nz, sources, O.NZ_BASE).count() == 0
    assert O.check_no_inference(nz, O.NZ_BASE).count() == 0


def test_drift_of_stored_exports(spark, tmp_path):
    sources = {b: dict(_bundle(_resources(), b), meta={"tag": [TAG]}) for b in ("b1", "b2")}
    short = _bundle(_resources()[:3], "b3")
    _frame(spark, [(b, json.dumps(x), None, None) for b, x in [*sources.items(), ("b3", short)]]) \
        .write.parquet(f"{tmp_path}/fhir_bundles.parquet")

    def export(b):
        out = json.loads(json.dumps(sources[b])) | {"id": f"{b}-nzbase"}
        for e in out["entry"]:
            if e["resource"]["resourceType"] in ("Patient", "MedicationStatement"):
                kind = {"Patient": "NzPatient"}.get(e["resource"]["resourceType"], "NzMedicationStatement")
                e["resource"]["meta"]["profile"] = [O.NZ_PROFILE_BASE + kind]
        return out

    same = json.dumps(export("b1"), sort_keys=True, indent=1).replace("36.5", "3.650e1")
    changed = json.dumps(export("b1")).replace('"final"', '"amended"', 1)
    stored = [("same", "b1", "nz-base", same), ("changed", "b1", "nz-base", changed), ("cut", "b1", "jp-core", same[:99]),
              ("gone", "b9", "nz-base", same), ("refused", "b3", "nz-base", "{}"), ("null", "b2", "nz-base", None)]
    spark.createDataFrame([(p, f"bundles/{b}.json", o, dt.datetime(2035, 1, 1), body) for p, b, o, body in stored],
                          SCHEMAS["derived_bundles"]).write.parquet(f"{tmp_path}/derived_bundles.parquet")
    rows = {(r.source_path[8:10], r.overlay, r.derived_path, r.drift)
            for r in readiness.detect_artifact_drift(spark, str(tmp_path)).collect()}
    assert rows == {("b1", "nz-base", "changed", "stale"), ("b1", "jp-core", "cut", "stale"),
                    ("b9", "nz-base", "gone", "extra"), ("b3", "nz-base", "refused", "extra"),
                    ("b2", "nz-base", "null", "stale"), ("b2", "jp-core", None, "missing")}


def test_stored_overlays_are_checked_entry_by_entry(spark):
    tables = tempfile.mkdtemp(prefix="run-")
    source = json.dumps(_bundle(_resources()))
    _frame(spark, [("b1", source, None, None)]).write.parquet(f"{tables}/fhir_bundles.parquet")
    fresh = json.loads(spark.range(1).select(O.overlaid_bundle(F.lit(source), O.NZ_BASE)).first()[0])
    short, changed = dict(fresh, entry=fresh["entry"][:-1]), json.loads(json.dumps(fresh))
    changed["entry"][1]["resource"]["status"] = "not-taken"
    changed["entry"][0]["resource"]["meta"]["profile"] = []
    stored = [("same", "b1", json.dumps(fresh)), ("short", "b1", json.dumps(short)), ("changed", "b1", json.dumps(changed)),
              ("empty", "b1", json.dumps(dict(fresh, entry=[]))), ("broken", "b1", "{"), ("orphan", "b2", json.dumps(fresh))]
    rows = [(name, f"bundles/{b}.json", "nz-base", dt.datetime(2035, 1, 2), body) for name, b, body in stored]
    spark.createDataFrame(rows, SCHEMAS["derived_bundles"]).write.parquet(f"{tables}/derived_bundles.parquet")
    found = [(r.derived_bundle_id, r.entry_pos, r.rule) for r in overlays.validate_overlay(spark, tables).collect()]
    assert sorted(found, key=str) == sorted([
        ("short", 29, "entry-count"), *[("empty", i, "entry-count") for i in range(30)], ("broken", None, "unparseable"),
        ("orphan", None, "source-not-accepted"), ("changed", 0, "profile"), ("changed", 0, "differs-from-overlay"),
        ("changed", 1, "differs-from-overlay")], key=str)
