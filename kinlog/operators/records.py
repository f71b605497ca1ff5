"""Explicit care records (one-day and weekly) to FHIR R4 transaction bundles.

Records are validated as tables of violation rows; an invalid record is
withheld whole. Valid records map to resource rows, then to bundle JSON, so
the same fact, finding and readiness rules that judge received bundles also
judge the bundles built here. Nothing is inferred: only explicit values are
mapped, and the ledger is never converted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinlog.functions import jsonv
from kinlog.functions.numbers import plain_decimal_text
from kinlog.operators.bundles import BASE_URL, CLASSIFICATION_SYSTEM, UCUM, entry_uuid

DAILY_VERSION = "care-record-daily-v1"
WEEKLY_VERSION = "care-record-weekly-v1"
CLASSIFICATION = "synthetic"
ID_PREFIX = "synthetic-"
LOINC = "http://loinc.org"
OBSERVATION_CATEGORY_SYSTEM = "http://terminology.hl7.org/CodeSystem/observation-category"
# Reviewed vital-sign mappings: kind -> (LOINC code, display, unit text, UCUM code).
OBSERVATION_MAPPINGS = {
    "body-temperature": ("8310-5", "Body temperature", "degrees Celsius", "Cel"),
    "heart-rate": ("8867-4", "Heart rate", "beats per minute", "/min"),
}
KEBAB = r"^[a-z0-9]+(-[a-z0-9]+)*$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
OFFSET = r"^([+-][0-9]{2}:[0-9]{2}|Z)$"
HHMM = r"^[0-9]{2}:[0-9]{2}$"


def _s(v: Column, path: str) -> Column:
    """String at ``path`` when it is a JSON string, else NULL."""
    node = jsonv.get(v, path)
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(node, "$", "string"))


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def _text_ok(c: Column) -> Column:
    return F.coalesce(_trim(c) != "", F.lit(False))


def _iso_date(c: Column) -> Column:
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def _num(node: Column) -> Column:
    """A JSON number (never a boolean or string) as double, else NULL."""
    return F.when(jsonv.is_number(node), F.try_variant_get(node, "$", "double"))


def _bool(node: Column) -> Column:
    return F.when(jsonv.is_boolean(node), F.try_variant_get(node, "$", "boolean"))


def _local_time_ok(date: Column, time: Column, tz: Column) -> Column:
    ts = F.concat(date, F.lit("T"), _trim(time), F.lit(":00"), F.regexp_replace(tz, "Z$", "+00:00"))
    return F.coalesce(_trim(time).rlike(HHMM) & tz.rlike(OFFSET) & ts.try_cast("timestamp").isNotNull(),
                      F.lit(False))


def _viol(rule: str, path: Column | str | None) -> Column:
    p = F.lit(path) if isinstance(path, str) or path is None else path
    return F.struct(F.lit(rule).alias("rule"), p.cast("string").alias("path"))


def parsed_records(records: DataFrame, kind: str) -> DataFrame:
    """Records under ``records/<patient>/<kind>/`` with the body as VARIANT in ``v``."""
    return records.where(F.col("record_path").rlike(f"^records/[^/]+/{kind}/")).select(
        "record_path", "received_at", jsonv.parse(F.col("body")).alias("v"))


def validate_records(records: DataFrame) -> DataFrame:
    """Every violation of the one-day record contract: ``(record_path, rule, path)``."""
    r = parsed_records(records, "daily")
    v = F.col("v")
    obj_ok = jsonv.as_object(v).isNotNull()
    rec_date = _s(v, "$.recorded_date")
    tz = _s(v, "$.timezone")
    meds = jsonv.get(v, "$.medications", "array<variant>")
    obs = jsonv.get(v, "$.observations", "array<variant>")

    def id_ok(c: Column) -> Column:
        return F.coalesce(_trim(c).startswith(ID_PREFIX), F.lit(False))

    top = [
        F.when(~F.coalesce(_s(v, "$.classification") == CLASSIFICATION, F.lit(False)),
               _viol("classification", "classification")),
        F.when(~F.coalesce(_s(v, "$.schema_version") == DAILY_VERSION, F.lit(False)), _viol("version", "schema_version")),
        F.when(_iso_date(rec_date).isNull(), _viol("date", "recorded_date")),
        F.when(~_text_ok(tz), _viol("text", "timezone")),
        F.when(~_text_ok(_s(v, "$.patient.identifier")), _viol("text", "patient.identifier")),
        F.when(~id_ok(_s(v, "$.patient.id")), _viol("id-prefix", "patient.id")),
        F.when(F.coalesce(F.size(meds), F.lit(0)) <= 0, _viol("empty-array", "medications")),
        F.when(F.coalesce(F.size(obs), F.lit(0)) <= 0, _viol("empty-array", "observations")),
        F.when(~id_ok(_s(v, "$.care_plan.id")), _viol("id-prefix", "care_plan.id")),
    ]
    for f in ("status", "intent", "title", "description", "activity"):
        top.append(F.when(~_text_ok(_s(v, f"$.care_plan.{f}")), _viol("text", f"care_plan.{f}")))
    start = _iso_date(_trim(_s(v, "$.care_plan.start")))
    end = _iso_date(_trim(_s(v, "$.care_plan.end")))
    top += [
        F.when(start.isNull(), _viol("period", "care_plan.start")),
        F.when(end.isNull(), _viol("period", "care_plan.end")),
        F.when(start > end, _viol("period", "care_plan.period")),
    ]

    def med_checks(m: Column, i: Column) -> Column:
        p = F.concat(F.lit("medications["), i.cast("string"), F.lit("]"))
        dose = _num(jsonv.get(m, "$.dose.value"))
        return F.array(
            F.when(~id_ok(_s(m, "$.id")), _viol("id-prefix", F.concat(p, F.lit(".id")))),
            F.when(~_text_ok(_s(m, "$.name")), _viol("text", F.concat(p, F.lit(".name")))),
            F.when(~_text_ok(_s(m, "$.scheduled_time")), _viol("text", F.concat(p, F.lit(".scheduled_time")))),
            F.when(_bool(jsonv.get(m, "$.taken")).isNull(), _viol("taken", F.concat(p, F.lit(".taken")))),
            F.when(~F.coalesce(dose > 0, F.lit(False)), _viol("dose", F.concat(p, F.lit(".dose.value")))),
            F.when(~_text_ok(_s(m, "$.dose.unit")), _viol("text", F.concat(p, F.lit(".dose.unit")))),
            F.when(~_text_ok(_s(m, "$.dose.ucum_code")), _viol("text", F.concat(p, F.lit(".dose.ucum_code")))),
            F.when(_text_ok(_s(m, "$.scheduled_time")) & ~_local_time_ok(rec_date, _s(m, "$.scheduled_time"), tz),
                   _viol("time", F.concat(p, F.lit(".scheduled_time")))),
        )

    def obs_checks(o: Column, i: Column) -> Column:
        p = F.concat(F.lit("observations["), i.cast("string"), F.lit("]"))
        kind = _trim(_s(o, "$.kind"))
        return F.array(
            F.when(~id_ok(_s(o, "$.id")), _viol("id-prefix", F.concat(p, F.lit(".id")))),
            F.when(~F.coalesce(kind.isin(list(OBSERVATION_MAPPINGS)), F.lit(False)),
                   _viol("kind", F.concat(p, F.lit(".kind")))),
            F.when(_num(jsonv.get(o, "$.value")).isNull(), _viol("value", F.concat(p, F.lit(".value")))),
            F.when(~_text_ok(_s(o, "$.effective_time")), _viol("text", F.concat(p, F.lit(".effective_time")))),
            F.when(_text_ok(_s(o, "$.effective_time")) & ~_local_time_ok(rec_date, _s(o, "$.effective_time"), tz),
                   _viol("time", F.concat(p, F.lit(".effective_time")))),
        )

    item = F.flatten(F.concat(
        F.transform(F.coalesce(meds, F.array().cast("array<variant>")), med_checks),
        F.transform(F.coalesce(obs, F.array().cast("array<variant>")), obs_checks)))
    found = F.when(~obj_ok, F.array(_viol("not-object", None))).otherwise(
        F.array_compact(F.concat(F.array(*top), item)))
    return r.select("record_path", F.explode(found).alias("x")).select("record_path", "x.rule", "x.path")


def validate_weekly_records(records: DataFrame) -> DataFrame:
    """Every violation of the weekly record contract: ``(record_path, rule, path)``."""
    r = parsed_records(records, "weekly")
    v = F.col("v")
    obj_ok = jsonv.as_object(v).isNotNull()
    start = _iso_date(_s(v, "$.analysis_window.start"))
    end = _iso_date(_s(v, "$.analysis_window.end"))
    meds = jsonv.get(v, "$.medication_schedule", "array<variant>")
    obs = jsonv.get(v, "$.observation_schedule", "array<variant>")
    days = F.coalesce(jsonv.get(v, "$.days", "array<variant>"), F.array().cast("array<variant>"))
    slots = F.transform(F.coalesce(meds, F.array().cast("array<variant>")), lambda m: _s(m, "$.slot"))
    kinds = F.transform(F.coalesce(obs, F.array().cast("array<variant>")), lambda o: _s(o, "$.kind"))
    top = [
        F.when(~F.coalesce(_s(v, "$.classification") == CLASSIFICATION, F.lit(False)),
               _viol("classification", "classification")),
        F.when(~F.coalesce(_s(v, "$.schema_version") == WEEKLY_VERSION, F.lit(False)),
               _viol("version", "schema_version")),
        F.when(~F.coalesce(F.datediff(end, start) == 6, F.lit(False)), _viol("window", "analysis_window")),
        F.when(F.coalesce(F.size(meds), F.lit(0)) <= 0, _viol("empty-schedule", "medication_schedule")),
        F.when(F.coalesce(F.size(obs), F.lit(0)) <= 0, _viol("empty-schedule", "observation_schedule")),
    ]
    key_checks = F.concat(
        F.transform(slots, lambda s, i: F.when(~F.coalesce(s.rlike(KEBAB), F.lit(False)), _viol(
            "key", F.concat(F.lit("medication_schedule["), i.cast("string"), F.lit("].slot"))))),
        F.transform(kinds, lambda k, i: F.when(~F.coalesce(k.rlike(KEBAB), F.lit(False)), _viol(
            "key", F.concat(F.lit("observation_schedule["), i.cast("string"), F.lit("].kind"))))))
    dates = F.transform(days, lambda d: _s(d, "$.date"))

    def day_checks(d: Column, i: Column) -> Column:
        p = F.concat(F.lit("days["), i.cast("string"), F.lit("]"))
        dd = _iso_date(_s(d, "$.date"))
        outside = F.when(~F.coalesce((dd >= start) & (dd <= end), F.lit(False)),
                         _viol("date-outside", F.concat(p, F.lit(".date"))))
        repeated = F.when(F.coalesce(F.array_position(F.slice(dates, 1, i), _s(d, "$.date")) > 0, F.lit(False))
                          & (i > 0), _viol("date-repeated", F.concat(p, F.lit(".date"))))
        taken_map = jsonv.as_object(jsonv.get(d, "$.taken"))
        taken = F.transform(slots, lambda s: F.when(
            ~jsonv.is_boolean(F.element_at(taken_map, F.coalesce(s, F.lit("")))),
            _viol("taken", F.concat(p, F.lit(".taken."), F.coalesce(s, F.lit("null"))))))
        values = F.transform(kinds, lambda k: F.when(
            _num(F.element_at(jsonv.as_object(jsonv.get(d, "$.observation_values")), k)).isNull(),
            _viol("value", F.concat(p, F.lit(".observation_values."), F.coalesce(k, F.lit("null"))))))
        return F.concat(F.array(outside, repeated), taken, values)

    per_day = F.flatten(F.transform(days, day_checks))
    found = F.when(~obj_ok, F.array(_viol("not-object", None))).otherwise(
        F.array_compact(F.concat(F.array(*top), key_checks, per_day)))
    return r.select("record_path", F.explode(found).alias("x")).select("record_path", "x.rule", "x.path")


def checked_records(records: DataFrame, kind: str) -> DataFrame:
    """Parsed records of one kind ('daily' or 'weekly') with a ``valid`` flag, validated once."""
    validate = validate_records if kind == "daily" else validate_weekly_records
    bad = validate(records).select("record_path").distinct().withColumn("_bad", F.lit(True))
    return parsed_records(records, kind).join(bad, "record_path", "left").select(
        "record_path", "received_at", "v", F.col("_bad").isNull().alias("valid"))


# Columns of the unified resource table built from records.
RESOURCE_COLUMNS = [
    "record_path", "bundle_id", "sort_key", "resource_type", "resource_id", "patient_id", "identifier",
    "status", "effective", "name", "dose_value", "dose_unit", "dose_code", "dosage_time", "kind", "value",
    "plan_intent", "plan_title", "plan_description", "plan_start", "plan_end", "plan_activity",
]


def _empty_cols(**given: Column) -> list[Column]:
    types = {"sort_key": "string", "dose_value": "double", "value": "double"}
    return [given[c].alias(c) if c in given else F.lit(None).cast(types.get(c, "string")).alias(c)
            for c in RESOURCE_COLUMNS]


def _patient_and_plan(recs: DataFrame, last_key: str) -> DataFrame:
    v = F.col("v")
    pid = _trim(_s(v, "$.patient.id"))
    patient = recs.select(*_empty_cols(
        record_path=F.col("record_path"), bundle_id=F.col("bundle_id"), sort_key=F.lit("0"),
        resource_type=F.lit("Patient"), resource_id=pid, patient_id=pid,
        identifier=_trim(_s(v, "$.patient.identifier"))))
    plan = recs.select(*_empty_cols(
        record_path=F.col("record_path"), bundle_id=F.col("bundle_id"), sort_key=F.lit(last_key),
        resource_type=F.lit("CarePlan"), resource_id=_trim(_s(v, "$.care_plan.id")), patient_id=pid,
        status=_trim(_s(v, "$.care_plan.status")), plan_intent=_trim(_s(v, "$.care_plan.intent")),
        plan_title=_trim(_s(v, "$.care_plan.title")), plan_description=_trim(_s(v, "$.care_plan.description")),
        plan_start=_trim(_s(v, "$.care_plan.start")), plan_end=_trim(_s(v, "$.care_plan.end")),
        plan_activity=_trim(_s(v, "$.care_plan.activity"))))
    return patient.unionByName(plan)


def _event_time(date: Column, time: Column, tz: Column) -> Column:
    return F.concat(date, F.lit("T"), _trim(time), F.lit(":00"), tz)


def daily_resources(records: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Resource rows of every valid one-day record, in bundle order by ``sort_key``."""
    checked = checked if checked is not None else checked_records(records, "daily")
    recs = checked.where("valid").drop("valid")
    v = F.col("v")
    recs = recs.withColumn("bundle_id", F.concat(_trim(_s(v, "$.patient.id")), F.lit("-"), _s(v, "$.recorded_date")))
    base = recs.select("record_path", "bundle_id", "v", _trim(_s(v, "$.patient.id")).alias("_pid"),
                       _s(v, "$.recorded_date").alias("_date"), _trim(_s(v, "$.timezone")).alias("_tz"))
    meds = base.select("*", F.posexplode(jsonv.get(F.col("v"), "$.medications", "array<variant>")).alias("i", "m"))
    med_rows = meds.select(*_empty_cols(
        record_path=F.col("record_path"), bundle_id=F.col("bundle_id"),
        sort_key=F.format_string("1-%06d", F.col("i")), resource_type=F.lit("MedicationStatement"),
        resource_id=_trim(_s(F.col("m"), "$.id")), patient_id=F.col("_pid"),
        status=F.when(_bool(jsonv.get(F.col("m"), "$.taken")), "completed").otherwise("not-taken"),
        effective=_event_time(F.col("_date"), _s(F.col("m"), "$.scheduled_time"), F.col("_tz")),
        name=_trim(_s(F.col("m"), "$.name")), dose_value=_num(jsonv.get(F.col("m"), "$.dose.value")),
        dose_unit=_trim(_s(F.col("m"), "$.dose.unit")), dose_code=_trim(_s(F.col("m"), "$.dose.ucum_code")),
        dosage_time=_trim(_s(F.col("m"), "$.scheduled_time"))))
    obs = base.select("*", F.posexplode(jsonv.get(F.col("v"), "$.observations", "array<variant>")).alias("i", "o"))
    obs_rows = obs.select(*_empty_cols(
        record_path=F.col("record_path"), bundle_id=F.col("bundle_id"),
        sort_key=F.format_string("2-%06d", F.col("i")), resource_type=F.lit("Observation"),
        resource_id=_trim(_s(F.col("o"), "$.id")), patient_id=F.col("_pid"), status=F.lit("final"),
        effective=_event_time(F.col("_date"), _s(F.col("o"), "$.effective_time"), F.col("_tz")),
        kind=_trim(_s(F.col("o"), "$.kind")), value=_num(jsonv.get(F.col("o"), "$.value"))))
    return _patient_and_plan(recs, "3").unionByName(med_rows).unionByName(obs_rows)


def expand_schedules(records: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Daily events of every valid weekly record: day elements crossed with both schedules."""
    checked = checked if checked is not None else checked_records(records, "weekly")
    recs = checked.where("valid").drop("valid")
    v = F.col("v")
    days = recs.select("record_path", "v", _trim(_s(v, "$.patient.id")).alias("_pid"),
                       F.posexplode(jsonv.get(v, "$.days", "array<variant>")).alias("day_pos", "d"))
    days = days.withColumn("date", _s(F.col("d"), "$.date"))
    med = days.select("*", F.posexplode(jsonv.get(F.col("v"), "$.medication_schedule", "array<variant>"))
                      .alias("sched_pos", "s"))
    slot = _s(F.col("s"), "$.slot")
    med_rows = med.select(
        "record_path", "date", "day_pos", "sched_pos", F.lit("medication").alias("event_kind"),
        F.concat(F.col("_pid"), F.lit("-"), F.regexp_replace("date", "-", ""), F.lit("-medication-"), slot)
        .alias("resource_id"),
        slot.alias("slot_or_kind"), _trim(_s(F.col("s"), "$.scheduled_time")).alias("local_time"),
        F.try_variant_get(F.element_at(jsonv.as_object(jsonv.get(F.col("d"), "$.taken")), slot), "$", "boolean")
        .alias("taken"),
        F.lit(None).cast("double").alias("value"),
        _num(jsonv.get(F.col("s"), "$.dose.value")).alias("dose_value"),
        _trim(_s(F.col("s"), "$.dose.unit")).alias("dose_unit"),
        _trim(_s(F.col("s"), "$.dose.ucum_code")).alias("dose_code"),
        _trim(_s(F.col("s"), "$.name")).alias("name"))
    obs = days.select("*", F.posexplode(jsonv.get(F.col("v"), "$.observation_schedule", "array<variant>"))
                      .alias("sched_pos", "s"))
    kind = _s(F.col("s"), "$.kind")
    obs_rows = obs.select(
        "record_path", "date", "day_pos", "sched_pos", F.lit("observation").alias("event_kind"),
        F.concat(F.col("_pid"), F.lit("-"), F.regexp_replace("date", "-", ""), F.lit("-observation-"), kind)
        .alias("resource_id"),
        kind.alias("slot_or_kind"), _trim(_s(F.col("s"), "$.effective_time")).alias("local_time"),
        F.lit(None).cast("boolean").alias("taken"),
        _num(F.element_at(jsonv.as_object(jsonv.get(F.col("d"), "$.observation_values")), kind)).alias("value"),
        F.lit(None).cast("double").alias("dose_value"), F.lit(None).cast("string").alias("dose_unit"),
        F.lit(None).cast("string").alias("dose_code"), F.lit(None).cast("string").alias("name"))
    return med_rows.unionByName(obs_rows)


def weekly_resources(records: DataFrame, checked: DataFrame | None = None) -> DataFrame:
    """Resource rows of every valid weekly record: Patient, each present day's events in date order, CarePlan."""
    checked = checked if checked is not None else checked_records(records, "weekly")
    recs = checked.where("valid").drop("valid")
    v = F.col("v")
    recs = recs.withColumn("bundle_id", F.concat(_trim(_s(v, "$.patient.id")), F.lit("-week-"),
                                                 _s(v, "$.analysis_window.start")))
    ctx = recs.select("record_path", "bundle_id", _trim(_s(v, "$.patient.id")).alias("_pid"),
                      _trim(_s(v, "$.timezone")).alias("_tz"))
    ev = expand_schedules(records, checked).join(ctx, "record_path")
    key = F.concat(F.lit("1-"), F.col("date"), F.lit("-"),
                   F.when(F.col("event_kind") == "medication", "1").otherwise("2"),
                   F.format_string("-%06d", F.col("sched_pos")))
    rows = ev.select(*_empty_cols(
        record_path=F.col("record_path"), bundle_id=F.col("bundle_id"), sort_key=key,
        resource_type=F.when(F.col("event_kind") == "medication", "MedicationStatement").otherwise("Observation"),
        resource_id=F.col("resource_id"), patient_id=F.col("_pid"),
        status=F.when(F.col("event_kind") == "observation", "final")
        .when(F.col("taken"), "completed").otherwise("not-taken"),
        effective=_event_time(F.col("date"), F.col("local_time"), F.col("_tz")),
        name=F.col("name"), dose_value=F.col("dose_value"), dose_unit=F.col("dose_unit"),
        dose_code=F.col("dose_code"), dosage_time=F.col("local_time"),
        kind=F.when(F.col("event_kind") == "observation", F.col("slot_or_kind")), value=F.col("value")))
    return _patient_and_plan(recs, "9").unionByName(rows)


def _meta() -> Column:
    return F.struct(F.array(F.struct(F.lit(CLASSIFICATION_SYSTEM).alias("system"), F.lit("synthetic").alias("code"),
                                     F.lit("Synthetic data").alias("display"))).alias("tag"))


def _mapping(kind: Column, idx: int) -> Column:
    m = F.create_map(*[x for k, vals in OBSERVATION_MAPPINGS.items() for x in (F.lit(k), F.lit(vals[idx]))])
    return F.element_at(m, kind)


def with_fhir_columns(resources: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Add entry_pos, full_url, request_url, subject_reference, code, display, unit, unit_code and resource_json."""
    w = Window.partitionBy("record_path").orderBy("sort_key")
    rt = F.col("resource_type")
    r = resources.withColumn("entry_pos", (F.row_number().over(w) - 1).cast("int")) \
        .withColumn("full_url", entry_uuid(rt, F.col("resource_id"), base_url)) \
        .withColumn("request_url", F.concat_ws("/", rt, F.col("resource_id"))) \
        .withColumn("subject_reference", F.when(rt != "Patient", entry_uuid(F.lit("Patient"), F.col("patient_id"),
                                                                             base_url))) \
        .withColumn("code", F.when(rt == "MedicationStatement", F.col("name"))
                    .when(rt == "Observation", _mapping(F.col("kind"), 0))) \
        .withColumn("display", F.when(rt == "Observation", _mapping(F.col("kind"), 1))) \
        .withColumn("unit", F.when(rt == "Observation", _mapping(F.col("kind"), 2))
                    .when(rt == "MedicationStatement", F.col("dose_unit"))) \
        .withColumn("unit_code", F.when(rt == "Observation", _mapping(F.col("kind"), 3))
                    .when(rt == "MedicationStatement", F.col("dose_code"))) \
        .withColumn("value", F.when(rt == "Observation", F.col("value")).when(rt == "MedicationStatement",
                                                                              F.col("dose_value")))
    subject = F.struct(F.col("subject_reference").alias("reference"))
    patient = F.to_json(F.struct(
        F.lit("Patient").alias("resourceType"), F.col("resource_id").alias("id"), _meta().alias("meta"),
        F.lit(True).alias("active"),
        F.array(F.struct(F.lit("temp").alias("use"), F.lit(f"{base_url}/NamingSystem/temp-id").alias("system"),
                         F.col("identifier").alias("value"))).alias("identifier")))
    med = F.to_json(F.struct(
        F.lit("MedicationStatement").alias("resourceType"), F.col("resource_id").alias("id"), _meta().alias("meta"),
        F.col("status"), F.struct(F.col("name").alias("text")).alias("medicationCodeableConcept"),
        subject.alias("subject"), F.col("effective").alias("effectiveDateTime"),
        F.col("effective").alias("dateAsserted"),
        F.array(F.struct(
            F.concat(plain_decimal_text(F.col("dose_value")), F.lit(" "), F.col("dose_unit"), F.lit(" at "),
                     F.col("dosage_time")).alias("text"),
            F.struct(F.array(F.col("effective")).alias("event")).alias("timing"),
            F.array(F.struct(F.struct(F.col("dose_value").alias("value"), F.col("dose_unit").alias("unit"),
                                      F.lit(UCUM).alias("system"), F.col("dose_code").alias("code"))
                             .alias("doseQuantity"))).alias("doseAndRate"))).alias("dosage")))
    obs = F.to_json(F.struct(
        F.lit("Observation").alias("resourceType"), F.col("resource_id").alias("id"), _meta().alias("meta"),
        F.col("status"),
        F.array(F.struct(F.array(F.struct(F.lit(OBSERVATION_CATEGORY_SYSTEM).alias("system"),
                                          F.lit("vital-signs").alias("code"), F.lit("Vital Signs").alias("display")))
                         .alias("coding"))).alias("category"),
        F.struct(F.col("display").alias("text"),
                 F.array(F.struct(F.lit(LOINC).alias("system"), F.col("code").alias("code"),
                                  F.col("display").alias("display"))).alias("coding")).alias("code"),
        subject.alias("subject"), F.col("effective").alias("effectiveDateTime"),
        F.struct(F.col("value").alias("value"), F.col("unit").alias("unit"), F.lit(UCUM).alias("system"),
                 F.col("unit_code").alias("code")).alias("valueQuantity")))
    plan = F.to_json(F.struct(
        F.lit("CarePlan").alias("resourceType"), F.col("resource_id").alias("id"), _meta().alias("meta"),
        F.col("status"), F.col("plan_intent").alias("intent"), F.col("plan_title").alias("title"),
        F.col("plan_description").alias("description"), subject.alias("subject"),
        F.struct(F.col("plan_start").alias("start"), F.col("plan_end").alias("end")).alias("period"),
        F.array(F.struct(F.struct(F.lit("scheduled").alias("status"), F.col("plan_activity").alias("description"))
                         .alias("detail"))).alias("activity")))
    body = F.when(rt == "Patient", patient).when(rt == "MedicationStatement", med) \
        .when(rt == "Observation", obs).otherwise(plan)
    return r.withColumn("resource_json", body)


def json_string(c: Column) -> Column:
    """A string column as a JSON string literal (quoted and escaped)."""
    return F.regexp_extract(F.to_json(F.struct(c.alias("x"))), r'^\{"x":(.*)\}$', 1)


def bundle_json(resources: DataFrame) -> DataFrame:
    """Transaction bundle JSON per record from its FHIR resource rows: ``(record_path, bundle_id, body)``."""
    req = F.to_json(F.struct(F.lit("PUT").alias("method"), F.col("request_url").alias("url")))
    entry = F.concat(F.lit('{"fullUrl":'), json_string(F.col("full_url")), F.lit(',"resource":'),
                     F.col("resource_json"), F.lit(',"request":'), req, F.lit("}"))
    per = resources.groupBy("record_path", "bundle_id").agg(
        F.array_sort(F.collect_list(F.struct("entry_pos", entry.alias("e")))).alias("es"))
    body = F.concat(F.lit('{"resourceType":"Bundle","id":'), json_string(F.col("bundle_id")),
                    F.lit(',"type":"transaction","meta":'), F.to_json(_meta()), F.lit(',"entry":['),
                    F.array_join(F.transform("es", lambda x: x["e"]), ","), F.lit("]}"))
    return per.select("record_path", "bundle_id", body.alias("body"))
