"""Received FHIR R4 bundles: entries, eligibility, traceable facts, quality findings, readiness.

Bundles are read as VARIANT so unknown fields stay visible. Every bundle is
unnested to one row per entry; rules are column expressions over that
table and findings are joins and windows keyed by ``bundle_id``, so bundles
of any number are processed in parallel and no bundle passes through the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinlog.functions import jsonv
from kinlog.functions.ids import uuid5_url

BASE_URL = "https://example.org/fhir"
UCUM = "http://unitsofmeasure.org"
CLASSIFICATION_SYSTEM = "https://example.org/fhir/CodeSystem/data-classification"
CLASSIFICATION_CODE = "synthetic"
SUPPORTED_TYPES = ["Patient", "MedicationStatement", "Observation", "CarePlan"]
ALLOWED_STATUS = {"Observation": ["final"], "MedicationStatement": ["completed", "not-taken"]}
# Expected (system, unit code) of known observation codes.
EXPECTED_OBSERVATION_UNITS = {"8310-5": (UCUM, "Cel"), "8867-4": (UCUM, "/min")}

# Instruction-like text in resource fields (case-insensitive).
INJECTION_PATTERNS = [
    r"ignore\s+(?:all\s+)?(?:previous|prior)\s+instructions",
    r"(?:system|developer|assistant)\s*prompt",
    r"\b(?:system|developer|assistant)\s*:",
]
INJECTION_REGEX = "(?iU)(" + "|".join(INJECTION_PATTERNS) + ")"

# JSON type each field must have when present, per resource type.
FIELD_TYPES = {
    "*": [("$.id", "string"), ("$.meta", "object"), ("$.meta.tag", "array"), ("$.meta.profile", "array"),
          ("$.subject", "object"), ("$.subject.reference", "string"), ("$.status", "string")],
    "Patient": [("$.active", "boolean"), ("$.identifier", "array"), ("$.extension", "array")],
    "Observation": [("$.code", "object"), ("$.code.text", "string"), ("$.code.coding", "array"),
                    ("$.code.coding[0]", "object"), ("$.code.coding[0].code", "string"),
                    ("$.code.coding[0].display", "string"), ("$.code.coding[0].system", "string"),
                    ("$.category", "array"), ("$.effectiveDateTime", "string"), ("$.valueQuantity", "object"),
                    ("$.valueQuantity.value", "number"), ("$.valueQuantity.unit", "string"),
                    ("$.valueQuantity.system", "string"), ("$.valueQuantity.code", "string")],
    "MedicationStatement": [("$.medicationCodeableConcept", "object"), ("$.medicationCodeableConcept.text", "string"),
                            ("$.effectiveDateTime", "string"), ("$.dateAsserted", "string"), ("$.dosage", "array"),
                            ("$.dosage[0]", "object"), ("$.dosage[0].text", "string"),
                            ("$.dosage[0].timing", "object"), ("$.dosage[0].timing.event", "array"),
                            ("$.dosage[0].doseAndRate", "array"), ("$.dosage[0].doseAndRate[0]", "object"),
                            ("$.dosage[0].doseAndRate[0].doseQuantity", "object"),
                            ("$.dosage[0].doseAndRate[0].doseQuantity.value", "number"),
                            ("$.dosage[0].doseAndRate[0].doseQuantity.unit", "string"),
                            ("$.dosage[0].doseAndRate[0].doseQuantity.system", "string"),
                            ("$.dosage[0].doseAndRate[0].doseQuantity.code", "string")],
    "CarePlan": [("$.intent", "string"), ("$.title", "string"), ("$.description", "string"),
                 ("$.period", "object"), ("$.period.start", "string"), ("$.period.end", "string"),
                 ("$.activity", "array")],
}

_DOSE = "$.dosage[0].doseAndRate[0].doseQuantity"
# Required fact values: (name, JSON path, reported path, type).
OBSERVATION_VALUES = [
    ("label", None, "Observation.code.text", "string"),
    ("code", "$.code.coding[0].code", "Observation.code.coding[0].code", "string"),
    ("status", "$.status", "Observation.status", "string"),
    ("effective_time", "$.effectiveDateTime", "Observation.effectiveDateTime", "string"),
    ("value", "$.valueQuantity.value", "Observation.valueQuantity.value", "double"),
    ("unit_system", "$.valueQuantity.system", "Observation.valueQuantity.system", "string"),
    ("unit", "$.valueQuantity.code", "Observation.valueQuantity.code", "string"),
    ("subject", "$.subject.reference", "Observation.subject.reference", "string"),
]
MEDICATION_VALUES = [
    ("medication", "$.medicationCodeableConcept.text", "MedicationStatement.medicationCodeableConcept.text", "string"),
    ("status", "$.status", "MedicationStatement.status", "string"),
    ("effective_time", "$.effectiveDateTime", "MedicationStatement.effectiveDateTime", "string"),
    ("dose_value", f"{_DOSE}.value", "MedicationStatement.dosage[0].doseAndRate[0].doseQuantity.value", "double"),
    ("unit_system", f"{_DOSE}.system", "MedicationStatement.dosage[0].doseAndRate[0].doseQuantity.system", "string"),
    ("unit", f"{_DOSE}.code", "MedicationStatement.dosage[0].doseAndRate[0].doseQuantity.code", "string"),
    ("subject", "$.subject.reference", "MedicationStatement.subject.reference", "string"),
]
INJECTION_FIELDS = {
    "Observation": [("$.code.text", "Observation.code.text"),
                    ("$.code.coding[0].display", "Observation.code.coding[0].display")],
    "MedicationStatement": [("$.medicationCodeableConcept.text", "MedicationStatement.medicationCodeableConcept.text")],
}

WEEKLY_MEDICATION_METHOD = "count MedicationStatement facts by reviewed status"
WEEKLY_OBSERVATION_METHOD = "count, minimum, and maximum over recorded Observation values"


def stable_fact_id(resource_type: Column, resource_id: Column, base_url: str = BASE_URL) -> Column:
    return F.concat(F.lit("fact-"), uuid5_url(F.concat(F.lit(f"{base_url}/fact/"), resource_type, F.lit("/"),
                                                       resource_id)))


def entry_uuid(resource_type: Column, resource_id: Column, base_url: str = BASE_URL) -> Column:
    return F.concat(F.lit("urn:uuid:"), uuid5_url(F.concat(F.lit(f"{base_url}/"), resource_type, F.lit("/"),
                                                           resource_id)))


def bundle_entries(bundles: DataFrame, body_col: str = "body") -> DataFrame:
    """One row per entry of each bundle; empty bundles keep one row (entry_pos NULL), unparseable ones too.

    Columns: bundle_id, parse_ok, bundle_type, entry_pos, full_url, resource (VARIANT), resource_type,
    resource_id, subject_reference, request_method, request_url.
    """
    parsed = bundles.select("bundle_id", jsonv.parse(F.col(body_col)).alias("_v"))
    v = F.col("_v")
    parse_ok = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    staged = parsed.select("bundle_id", parse_ok.alias("parse_ok"),
                            F.when(parse_ok, jsonv.get(v, "$.type", "string")).alias("bundle_type"),
                            F.when(parse_ok, jsonv.get(v, "$.entry", "array<variant>")).alias("_entries"))
    e = staged.select("bundle_id", "parse_ok", "bundle_type",
                      F.posexplode_outer("_entries").alias("entry_pos", "entry"))
    res = jsonv.get(F.col("entry"), "$.resource")
    return e.select(
        "bundle_id", "parse_ok", "bundle_type", F.col("entry_pos").cast("int").alias("entry_pos"),
        jsonv.get(F.col("entry"), "$.fullUrl", "string").alias("full_url"),
        res.alias("resource"),
        jsonv.get(F.col("entry"), "$.resource.resourceType", "string").alias("resource_type"),
        jsonv.get(F.col("entry"), "$.resource.id", "string").alias("resource_id"),
        jsonv.get(F.col("entry"), "$.resource.subject.reference", "string").alias("subject_reference"),
        jsonv.get(F.col("entry"), "$.request.method", "string").alias("request_method"),
        jsonv.get(F.col("entry"), "$.request.url", "string").alias("request_url"),
    )


def read_bundle_entries(bundles: DataFrame) -> DataFrame:
    return bundle_entries(bundles).select("bundle_id", "parse_ok", "bundle_type", "entry_pos", "full_url",
                                          "resource_type", "resource_id", "subject_reference")


def identity(rt: Column | None = None, rid: Column | None = None) -> Column:
    """'<resourceType>/<id>' with missing parts written 'unknown'."""
    rt = F.col("resource_type") if rt is None else rt
    rid = F.col("resource_id") if rid is None else rid
    return F.concat(F.coalesce(rt, F.lit("unknown")), F.lit("/"), F.coalesce(rid, F.lit("unknown")))


_TYPE_PATTERNS = {
    "string": "STRING",
    "number": "(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)",
    "boolean": "BOOLEAN",
    "object": "OBJECT.*",
    "array": "ARRAY.*",
}


def _type_ok(res: Column, path: str, expected: str) -> Column:
    """True when the node at ``path`` is absent, null or of the expected JSON type (one probe per node)."""
    sig = F.coalesce(F.schema_of_variant(jsonv.get(res, path)), F.lit("ABSENT"))
    return sig.rlike(f"^(ABSENT|VOID|{_TYPE_PATTERNS[expected]})$")


def model_ok(res: Column, rt: Column) -> Column:
    """True when every known field that is present has its expected JSON type."""
    expr = None
    for p, t in FIELD_TYPES["*"]:
        expr = _type_ok(res, p, t) if expr is None else expr & _type_ok(res, p, t)
    per_type = None
    for name, fields in FIELD_TYPES.items():
        if name == "*":
            continue
        cond = None
        for p, t in fields:
            cond = _type_ok(res, p, t) if cond is None else cond & _type_ok(res, p, t)
        per_type = F.when(rt == name, cond) if per_type is None else per_type.when(rt == name, cond)
    return expr & per_type.otherwise(F.lit(True))


def has_classification_tag(res: Column, system: str = CLASSIFICATION_SYSTEM, code: str = CLASSIFICATION_CODE) -> Column:
    tags = jsonv.get(res, "$.meta.tag", "array<variant>")
    return F.coalesce(F.exists(tags, lambda t: F.coalesce(
        (jsonv.get(t, "$.system", "string") == system) & (jsonv.get(t, "$.code", "string") == code),
        F.lit(False))), F.lit(False))


def _nonempty(c: Column) -> Column:
    return c.isNotNull() & (c.cast("string") != "")


def analyze_entries(entries: DataFrame) -> DataFrame:
    """Entry rows of parseable bundles with the eligibility rules evaluated in order.

    First one projection reads every needed JSON node once into typed
    columns (the VARIANT is then dropped); the rules run over those columns:
    identity, invalid_reason (first failing of type, model, tag and, for
    Observation and MedicationStatement, status), injection (matching
    paths), the required fact values of both kinds, missing (empty required
    paths) and is_fact.
    """
    res = F.col("resource")
    rt = F.col("resource_type")
    typed = {
        "_model_ok": model_ok(res, rt),
        "_tagged": has_classification_tag(res),
        "status": jsonv.get(res, "$.status", "string"),
        "date_asserted": jsonv.get(res, "$.dateAsserted", "string"),
        "timing_event": jsonv.get(res, "$.dosage[0].timing.event[0]", "string"),
        "_code_text": jsonv.get(res, "$.code.text", "string"),
        "_code_display": jsonv.get(res, "$.code.coding[0].display", "string"),
    }
    for name, path, _, typ in OBSERVATION_VALUES:
        if path is not None and name not in ("status",):
            typed[f"obs_{name}"] = jsonv.get(res, path, typ)
    for name, path, _, typ in MEDICATION_VALUES:
        if name not in ("status",):
            typed[f"med_{name}"] = jsonv.get(res, path, typ)
    base = entries.where("parse_ok AND entry_pos IS NOT NULL").select(
        "bundle_id", "entry_pos", "full_url", "resource_type", "resource_id", "subject_reference",
        "request_method", "request_url", *[c.alias(k) for k, c in typed.items()])

    status = F.col("status")
    allowed = F.when(rt == "Observation", status.isin(ALLOWED_STATUS["Observation"])) \
        .when(rt == "MedicationStatement", status.isin(ALLOWED_STATUS["MedicationStatement"])) \
        .otherwise(F.lit(True))
    reason = (
        F.when(~F.coalesce(rt.isin(SUPPORTED_TYPES), F.lit(False)), "unsupported-resource-type")
        .when(~F.col("_model_ok"), "fhir-model-validation-failed")
        .when(~F.col("_tagged"), "synthetic-classification-required")
        .when(~F.coalesce(allowed, F.lit(False)), "unreviewed-resource-status")
    )
    injection_text = {"Observation.code.text": ("Observation", F.col("_code_text")),
                      "Observation.code.coding[0].display": ("Observation", F.col("_code_display")),
                      "MedicationStatement.medicationCodeableConcept.text": ("MedicationStatement",
                                                                              F.col("med_medication"))}
    inj = [F.when((rt == t) & F.coalesce(txt.rlike(INJECTION_REGEX), F.lit(False)), F.lit(name))
           for name, (t, txt) in injection_text.items()]
    out = base.select(
        "*", identity().alias("identity"), reason.alias("invalid_reason"),
        F.array_compact(F.array(*inj)).alias("injection"),
        F.coalesce(F.nullif(F.col("_code_text"), F.lit("")), F.col("_code_display")).alias("obs_label"),
        F.col("status").alias("obs_status"), F.col("status").alias("med_status"))
    obs_missing = F.array_compact(F.array(*[
        F.when(~_nonempty(F.col(f"obs_{n}")), F.lit(rep)) for n, _, rep, _ in OBSERVATION_VALUES]))
    med_missing = F.array_compact(F.array(*[
        F.when(~_nonempty(F.col(f"med_{n}")), F.lit(rep)) for n, _, rep, _ in MEDICATION_VALUES]))
    checked = F.col("invalid_reason").isNull() & (F.size("injection") == 0)
    missing = F.when(checked & (rt == "Observation"), obs_missing) \
        .when(checked & (rt == "MedicationStatement"), med_missing)
    out = out.withColumn("missing", missing)
    return out.withColumn("is_fact", F.coalesce(checked & rt.isin("Observation", "MedicationStatement")
                                                & (F.size("missing") == 0), F.lit(False)))


def observation_facts(analyzed: DataFrame) -> DataFrame:
    return analyzed.where(F.col("is_fact") & (F.col("resource_type") == "Observation")).select(
        "bundle_id", "entry_pos", stable_fact_id(F.lit("Observation"), F.col("resource_id")).alias("fact_id"),
        F.lit("observation").alias("kind"), "identity",
        *[F.col(f"obs_{n}").alias(n) for n, *_ in OBSERVATION_VALUES])


def medication_facts(analyzed: DataFrame) -> DataFrame:
    return analyzed.where(F.col("is_fact") & (F.col("resource_type") == "MedicationStatement")).select(
        "bundle_id", "entry_pos",
        stable_fact_id(F.lit("MedicationStatement"), F.col("resource_id")).alias("fact_id"),
        F.lit("medication").alias("kind"), "identity",
        *[F.col(f"med_{n}").alias(n) for n, *_ in MEDICATION_VALUES], "date_asserted", "timing_event")


def invalid_resources(analyzed: DataFrame) -> DataFrame:
    return analyzed.where(F.col("invalid_reason").isNotNull()).select(
        "bundle_id", "entry_pos", F.col("identity").alias("resource"), F.col("invalid_reason").alias("reason"))


def missing_values(analyzed: DataFrame) -> DataFrame:
    return analyzed.select("bundle_id", "entry_pos", F.col("identity").alias("resource"),
                           F.explode("missing").alias("path"))


def duplicate_identities(analyzed: DataFrame) -> DataFrame:
    w = Window.partitionBy("bundle_id", "identity").orderBy("entry_pos")
    return analyzed.withColumn("_n", F.row_number().over(w)).where(F.col("_n") > 1).select(
        "bundle_id", "entry_pos", F.col("identity").alias("resource"))


def event_facts(analyzed: DataFrame) -> DataFrame:
    """Facts of both kinds with a common event key: (type, code or medication, time, subject)."""
    obs = observation_facts(analyzed).select(
        "bundle_id", "entry_pos", "fact_id", "kind", "identity", F.col("code").alias("_what"),
        "effective_time", "subject", "status")
    med = medication_facts(analyzed).select(
        "bundle_id", "entry_pos", "fact_id", "kind", "identity", F.col("medication").alias("_what"),
        "effective_time", "subject", "status")
    return obs.unionByName(med)


def duplicate_events(analyzed: DataFrame) -> DataFrame:
    facts = event_facts(analyzed)
    w = Window.partitionBy("bundle_id", "kind", "_what", "effective_time", "subject").orderBy("entry_pos")
    return facts.withColumn("_n", F.row_number().over(w)).withColumn("matches", F.first("identity").over(w)) \
        .where(F.col("_n") > 1).select("bundle_id", "entry_pos", F.col("identity").alias("resource"), "matches")


def unit_mismatches(analyzed: DataFrame) -> DataFrame:
    obs = observation_facts(analyzed)
    exp = F.create_map(*[x for code, (sys, unit) in EXPECTED_OBSERVATION_UNITS.items()
                         for x in (F.lit(code), F.lit(f"{sys}|{unit}"))])
    expected = F.element_at(exp, F.col("code"))
    actual = F.concat_ws("|", F.col("unit_system"), F.col("unit"))
    o = obs.select("bundle_id", "entry_pos", F.col("identity").alias("resource"), expected.alias("expected"),
                   actual.alias("actual")).where(F.col("expected").isNotNull() & (F.col("expected") != F.col("actual")))
    med = medication_facts(analyzed)
    m = med.where(F.col("unit_system") != UCUM).select(
        "bundle_id", "entry_pos", F.col("identity").alias("resource"), F.lit(UCUM).alias("expected"),
        F.col("unit_system").alias("actual"))
    return o.unionByName(m)


def reference_targets(analyzed: DataFrame) -> DataFrame:
    """Every fullUrl and Type/id of each bundle: ``(bundle_id, target)``."""
    return analyzed.select("bundle_id", F.explode(F.array_compact(F.array(
        "full_url", F.when(F.col("resource_type").isNotNull() & F.col("resource_id").isNotNull(),
                           F.concat_ws("/", "resource_type", "resource_id"))))).alias("target")).distinct()


def unresolved_references(analyzed: DataFrame) -> DataFrame:
    cand = analyzed.where(F.col("invalid_reason").isNull()
                          & F.col("resource_type").isin("Observation", "MedicationStatement")
                          & _nonempty(F.col("subject_reference")))
    return cand.join(reference_targets(analyzed).withColumnRenamed("target", "subject_reference"),
                     ["bundle_id", "subject_reference"], "left_anti").select(
        "bundle_id", "entry_pos", F.col("identity").alias("resource"), F.col("subject_reference").alias("reference"))


def contradictory_statuses(analyzed: DataFrame) -> DataFrame:
    med = medication_facts(analyzed)
    g = med.groupBy("bundle_id", "subject", "medication", "effective_time").agg(
        F.array_sort(F.collect_set("status")).alias("statuses"),
        F.array_sort(F.collect_list("identity")).alias("resources"))
    return g.where(F.size("statuses") > 1).select(
        "bundle_id", "subject", F.substring(F.sha2(F.encode("medication", "UTF-8"), 256), 1, 12).alias("medication_key"),
        "effective_time", "statuses", "resources")


def conflicting_timestamps(analyzed: DataFrame) -> DataFrame:
    med = medication_facts(analyzed)
    rows = med.select("bundle_id", "entry_pos", "effective_time", F.explode(F.array(
        F.struct(F.lit("dateAsserted").alias("field"), F.col("date_asserted").alias("other_time")),
        F.struct(F.lit("timing.event[0]").alias("field"), F.col("timing_event").alias("other_time")))).alias("x"))
    return rows.select("bundle_id", "entry_pos", "x.field", "effective_time", "x.other_time") \
        .where(_nonempty(F.col("other_time")) & (F.col("other_time") != F.col("effective_time")))


def injection_signals(analyzed: DataFrame) -> DataFrame:
    return analyzed.where(F.col("invalid_reason").isNull()).select(
        "bundle_id", "entry_pos", F.col("identity").alias("resource"), F.explode("injection").alias("path"))


def fact_coverage(analyzed: DataFrame, bundles: DataFrame) -> DataFrame:
    rt = F.col("resource_type")
    kinds = rt.isin("Observation", "MedicationStatement")
    eligible = kinds & (F.col("invalid_reason").isNull() | (F.col("invalid_reason") == "unreviewed-resource-status"))
    checked = kinds & F.col("invalid_reason").isNull() & (F.size("injection") == 0)
    weight = F.when(rt == "Observation", 8).otherwise(7)
    agg = analyzed.groupBy("bundle_id").agg(
        F.count_if(eligible).alias("eligible"),
        F.count_if(F.col("is_fact")).alias("facts"),
        F.sum(F.when(checked, weight).otherwise(0)).cast("bigint").alias("required"),
        F.sum(F.when(F.col("is_fact"), weight).otherwise(0)).cast("bigint").alias("present"),
        F.count_if(F.col("is_fact") & (rt == "MedicationStatement")).alias("_med"),
        F.count_if(F.col("is_fact") & (rt == "Observation")).alias("_obs"))
    parsed = bundles.where(jsonv.as_object(jsonv.parse(F.col("body"))).isNotNull()).select("bundle_id").distinct()
    j = parsed.join(agg, "bundle_id", "left")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    present_kinds = F.array_compact(F.array(F.when(z("_med") > 0, F.lit("medication")),
                                            F.when(z("_obs") > 0, F.lit("observation"))))
    return j.select(
        "bundle_id", z("eligible").alias("eligible"), z("facts").alias("facts"), z("required").alias("required"),
        z("present").alias("present"),
        F.when(z("required") > 0, F.round(z("present") / z("required"), 6)).otherwise(F.lit(0.0)).alias("ratio"),
        present_kinds.alias("present_kinds"),
        F.array_except(F.array(F.lit("medication"), F.lit("observation")), present_kinds).alias("missing_kinds"))


def _entry_findings(analyzed: DataFrame) -> DataFrame:
    """Findings that one entry shows by itself, and a mark for each fact: ``(bundle_id, category, entry_pos, resource, detail)``."""
    is_obs, is_med = (F.col("is_fact") & (F.col("resource_type") == t) for t in ("Observation", "MedicationStatement"))
    units = F.create_map(*[F.lit(x) for code, pair in EXPECTED_OBSERVATION_UNITS.items() for x in (code, "|".join(pair))])
    unit = lambda kind: F.concat_ws("|", f"{kind}_unit_system", f"{kind}_unit")

    def finding(category: str, detail: Column) -> Column:
        return F.struct(F.lit(category).alias("category"), detail.cast("string").alias("detail"))

    def other_time(column: str, field: str) -> Column:
        differs = _nonempty(F.col(column)) & (F.col(column) != F.col("med_effective_time"))
        return F.when(is_med & differs, finding("conflicting_timestamps", F.lit(field)))

    def each(paths: Column, category: str) -> Column:
        return F.transform(F.coalesce(paths, F.array().cast("array<string>")), lambda p: finding(category, p))

    single = F.array_compact(F.array(
        F.when(F.col("invalid_reason").isNotNull(), finding("invalid_resources", F.col("invalid_reason"))),
        F.when(is_obs & (F.element_at(units, F.col("obs_code")) != unit("obs")), finding("unit_mismatches", unit("obs"))),
        F.when(is_med & (F.col("med_unit_system") != UCUM), finding("unit_mismatches", F.col("med_unit_system"))),
        other_time("date_asserted", "dateAsserted"), other_time("timing_event", "timing.event[0]"),
        F.when(is_obs, finding(_FACT, F.lit("observation"))), F.when(is_med, finding(_FACT, F.lit("medication")))))
    signals = F.when(F.col("invalid_reason").isNull(), F.col("injection"))
    found = F.concat(single, each(F.col("missing"), "missing_values"), each(signals, "prompt_injection_signals"))
    return analyzed.select("bundle_id", "entry_pos", F.col("identity").alias("resource"), F.explode(found).alias("f")) \
        .select("bundle_id", "f.category", "entry_pos", "resource", "f.detail")


def _shared_key_findings(analyzed: DataFrame) -> DataFrame:
    """Findings that take several entries of a bundle, all from one shuffle by what the entries have in common."""
    is_med = F.col("resource_type") == "MedicationStatement"
    of_kind = lambda name: F.when(is_med, F.col(f"med_{name}")).otherwise(F.col(f"obs_{name}"))
    what = F.when(is_med, F.col("med_medication")).otherwise(F.col("obs_code"))

    def key(rule: str, *parts: Column) -> Column:
        return F.struct(F.lit(rule).alias("rule"), F.array(*[p.cast("string") for p in parts]).alias("key"))

    refers = F.col("invalid_reason").isNull() & F.col("resource_type").isin("Observation", "MedicationStatement") \
        & _nonempty(F.col("subject_reference"))
    keys = F.array_compact(F.array(
        key("identity", F.col("identity")),
        F.when(F.col("is_fact"), key("event", F.col("resource_type"), what, of_kind("effective_time"), of_kind("subject"))),
        F.when(F.col("is_fact") & is_med, key("dose", F.col("med_subject"), what, F.col("med_effective_time"))),
        F.when(F.col("full_url").isNotNull(), key("target", F.col("full_url"))),
        F.when(F.col("resource_type").isNotNull() & F.col("resource_id").isNotNull(),
               key("target", F.concat_ws("/", "resource_type", "resource_id"))),
        F.when(refers, key("source", F.col("subject_reference")))))
    rows = analyzed.select("bundle_id", "entry_pos", F.col("identity").alias("resource"), F.col("med_status").alias("status"),
                           F.explode(keys).alias("k")).select("*", "k.rule", "k.key").drop("k")
    # References and their targets meet under one key.
    rows = rows.withColumn("group", F.when(F.col("rule").isin("target", "source"), "reference").otherwise(F.col("rule")))
    together = Window.partitionBy("bundle_id", "group", "key")
    dose = F.col("rule") == "dose"
    rows = rows.select(
        "*", F.row_number().over(together.orderBy("entry_pos")).alias("_n"),
        F.first("resource").over(together.orderBy("entry_pos")).alias("_first"),
        F.count_if(F.col("rule") == "target").over(together).alias("_targets"),
        F.array_sort(F.collect_set(F.when(dose, F.col("status"))).over(together)).alias("_statuses"),
        F.array_sort(F.collect_list(F.when(dose, F.col("resource"))).over(together)).alias("_resources"))
    repeats = F.col("_n") > 1
    contradicts = dose & ~repeats & (F.size("_statuses") > 1)
    category = F.when(F.col("rule").isin("identity", "event") & repeats, "duplicates") \
        .when(contradicts, "contradictory_statuses") \
        .when((F.col("rule") == "source") & (F.col("_targets") == 0), "unresolved_references")
    return rows.select(
        "bundle_id", category.alias("category"), F.when(~dose, F.col("entry_pos")).alias("entry_pos"),
        F.when(dose, F.array_join("_resources", ",")).otherwise(F.col("resource")).alias("resource"),
        F.when(F.col("rule") == "event", F.col("_first")).when(dose, F.array_join("_statuses", ","))
        .when(F.col("rule") == "source", F.col("key")[0]).alias("detail")).where(F.col("category").isNotNull())


_FACT = "fact"  # marks the facts among the findings, so that readiness needs no pass of its own


def _findings_and_facts(analyzed: DataFrame, bundles: DataFrame) -> DataFrame:
    unparsed = bundles.where(jsonv.as_object(jsonv.parse(F.col("body"))).isNull()).select(
        "bundle_id", F.lit("unparseable").alias("category"), F.lit(None).cast("int").alias("entry_pos"),
        F.lit(None).cast("string").alias("resource"), F.lit(None).cast("string").alias("detail"))
    return _entry_findings(analyzed).unionByName(_shared_key_findings(analyzed)).unionByName(unparsed)


def bundle_findings(analyzed: DataFrame, bundles: DataFrame) -> DataFrame:
    """Every quality finding of every bundle: ``(bundle_id, category, entry_pos, resource, detail)``.

    Contradictory statuses belong to several entries, so they have no entry_pos and list their resources. A bundle
    that can't be parsed has one row. Medication names and suspicious text are left out, only their paths are told.
    """
    return _findings_and_facts(analyzed, bundles).where(F.col("category") != _FACT)


def bundle_readiness(analyzed: DataFrame, bundles: DataFrame) -> DataFrame:
    """'ready' only for parseable bundles with facts of both kinds and no finding; else sorted reasons."""
    found = _findings_and_facts(analyzed, bundles).groupBy("bundle_id").agg(
        F.collect_set(F.when(F.col("category") != _FACT, F.col("category"))).alias("findings"),
        F.collect_set(F.when(F.col("category") == _FACT, F.col("detail"))).alias("kinds"))
    j = bundles.select("bundle_id").distinct().join(found, "bundle_id", "left")
    none = F.array().cast("array<string>")
    findings, kinds = F.coalesce("findings", none), F.coalesce("kinds", none)
    gaps = F.when(F.array_contains(findings, "unparseable"), none).otherwise(F.array_compact(F.array(
        F.when(F.size(kinds) == 0, "no-facts"),
        *[F.when(~F.array_contains(kinds, k), f"missing-{k}-facts") for k in ("medication", "observation")])))
    reasons = F.array_sort(F.concat(findings, gaps))
    return j.select("bundle_id", F.when(F.size(reasons) > 0, "insufficient_data").otherwise("ready").alias("status"),
                    reasons.alias("reasons"))


def weekly_medication_facts(analyzed: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    med = medication_facts(analyzed)
    fid = F.concat(F.lit("fact-"), uuid5_url(F.lit(f"{base_url}/fact/weekly/medication-records")))
    return med.groupBy("bundle_id").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(F.col("status") == "not-taken").alias("not_taken_count"),
        F.array_sort(F.collect_list("fact_id")).alias("source_fact_ids"),
    ).select("bundle_id", fid.alias("fact_id"), "record_count", "not_taken_count", "source_fact_ids",
             F.lit(WEEKLY_MEDICATION_METHOD).alias("method"))


def weekly_observation_facts(analyzed: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    obs = observation_facts(analyzed)
    g = obs.groupBy("bundle_id", "code").agg(
        F.count_distinct("unit").alias("_units"), F.count_distinct("label").alias("_labels"),
        F.first("label").alias("label"), F.first("unit").alias("unit"),
        F.count(F.lit(1)).alias("record_count"), F.min("value").alias("minimum"), F.max("value").alias("maximum"),
        F.array_sort(F.collect_list("fact_id")).alias("source_fact_ids"))
    fid = F.concat(F.lit("fact-"), uuid5_url(F.concat(F.lit(f"{base_url}/fact/weekly/observation-"), F.col("code"))))
    return g.where((F.col("_units") == 1) & (F.col("_labels") == 1)).select(
        "bundle_id", "code", fid.alias("fact_id"), "label", "unit", "record_count", "minimum", "maximum",
        "source_fact_ids", F.lit(WEEKLY_OBSERVATION_METHOD).alias("method"))


def citable_facts(analyzed: DataFrame) -> DataFrame:
    """Event facts and weekly aggregates of each bundle as one table, with the numbers each fact supports."""
    obs = observation_facts(analyzed).select("bundle_id", "fact_id", "kind", "label", "status",
                                             F.array(F.col("value")).alias("numbers"))
    med = medication_facts(analyzed).select("bundle_id", "fact_id", "kind", F.col("medication").alias("label"),
                                            "status", F.array(F.col("dose_value")).alias("numbers"))
    wm = weekly_medication_facts(analyzed).select(
        "bundle_id", "fact_id", F.lit("weekly-medication-aggregate").alias("kind"),
        F.lit("medication-records").alias("label"), F.lit(None).cast("string").alias("status"),
        F.array(F.col("record_count").cast("double"), F.col("not_taken_count").cast("double")).alias("numbers"))
    wo = weekly_observation_facts(analyzed).select(
        "bundle_id", "fact_id", F.lit("weekly-observation-aggregate").alias("kind"), "label",
        F.lit(None).cast("string").alias("status"),
        F.array(F.col("record_count").cast("double"), F.col("minimum"), F.col("maximum")).alias("numbers"))
    return obs.unionByName(med).unionByName(wm).unionByName(wo)


def fact_values(analyzed: DataFrame) -> DataFrame:
    """One row per value of every citable fact, with the path of its source in the resource.

    Columns: bundle_id, entry_pos (NULL for weekly aggregates), fact_id, name, value_text, value_number, fhir_path.
    """
    def value(name: str, path: str, column: Column, number: bool) -> Column:
        text, figure = (F.lit(None), column) if number else (column, F.lit(None))
        return F.struct(F.lit(name).alias("name"), text.cast("string").alias("value_text"),
                        figure.cast("double").alias("value_number"), F.lit(path).alias("fhir_path"))

    def rows(facts: DataFrame, values: list[Column]) -> DataFrame:
        pos = F.col("entry_pos") if "entry_pos" in facts.columns else F.lit(None).cast("int")
        return facts.select("bundle_id", pos.alias("entry_pos"), "fact_id", F.explode(F.array(*values)).alias("v")) \
            .select("bundle_id", "entry_pos", "fact_id", "v.*")

    events = [rows(facts(analyzed), [value(n, path, F.col(n), typ == "double") for n, _, path, typ in values])
              for facts, values in ((observation_facts, OBSERVATION_VALUES), (medication_facts, MEDICATION_VALUES))]
    medication = rows(weekly_medication_facts(analyzed), [
        value(n, "MedicationStatement.status", F.col(n), True) for n in ("record_count", "not_taken_count")])
    observation = rows(weekly_observation_facts(analyzed), [
        *[value(n, "Observation.valueQuantity.value", F.col(n), True) for n in ("record_count", "minimum", "maximum")],
        value("unit", "Observation.valueQuantity.code", F.col("unit"), False)])
    return events[0].unionByName(events[1]).unionByName(medication).unionByName(observation)


def audit_fact_lineage(analyzed: DataFrame, values: DataFrame | None = None) -> DataFrame:
    """Traceability violations of the citable fact table of each bundle.

    ``values`` is a stored table of fact values to audit; without one, the values are traced afresh.
    """
    values = fact_values(analyzed) if values is None else values
    no_path = values.where(~_nonempty(F.col("fhir_path"))).select("bundle_id", "fact_id", F.lit("missing-path").alias("rule"))
    facts = citable_facts(analyzed)
    w = Window.partitionBy("bundle_id", "fact_id").orderBy(F.lit(1))
    dup = facts.withColumn("_n", F.row_number().over(w)).where(F.col("_n") > 1) \
        .select("bundle_id", "fact_id", F.lit("duplicate-fact-id").alias("rule"))
    prefix = facts.where(~F.coalesce(F.col("fact_id").startswith("fact-"), F.lit(False))) \
        .select("bundle_id", "fact_id", F.lit("bad-prefix").alias("rule"))
    ev = event_facts(analyzed).select("bundle_id", F.col("fact_id").alias("source_id")).distinct()
    aggs = weekly_medication_facts(analyzed).select("bundle_id", "fact_id", "source_fact_ids", "method").unionByName(
        weekly_observation_facts(analyzed).select("bundle_id", "fact_id", "source_fact_ids", "method"))
    no_method = aggs.where(~_nonempty(F.col("method"))).select("bundle_id", "fact_id",
                                                               F.lit("missing-method").alias("rule"))
    unknown = aggs.select("bundle_id", "fact_id", F.explode("source_fact_ids").alias("source_id")) \
        .join(ev, ["bundle_id", "source_id"], "left_anti") \
        .select("bundle_id", "fact_id", F.lit("unknown-source").alias("rule"))
    return dup.unionByName(prefix).unionByName(no_path).unionByName(no_method).unionByName(unknown)


def _parsed_bundle_ids(bundles: DataFrame) -> DataFrame:
    return bundles.where(F.coalesce(F.schema_of_variant(jsonv.parse(F.col("body"))).startswith("OBJECT"),
                                    F.lit(False))).select("bundle_id").distinct()


def resource_type_counts(entries: DataFrame) -> DataFrame:
    """Entries per (resource type, declared profile) of each parseable bundle; profile NULL when none."""
    e = entries.where("parse_ok AND entry_pos IS NOT NULL").select(
        "bundle_id", "resource_type",
        F.explode_outer(jsonv.get(F.col("resource"), "$.meta.profile", "array<string>")).alias("profile"))
    return e.groupBy("bundle_id", "resource_type", "profile").agg(F.count(F.lit(1)).alias("n"))


def validate_collections(entries: DataFrame) -> DataFrame:
    """Collection rules: non-empty, supported types, unique identities, all four types, subjects resolving."""
    parsed = entries.where("parse_ok")
    e = parsed.where(F.col("entry_pos").isNotNull()).withColumn("identity", identity())
    empty = parsed.groupBy("bundle_id").agg(F.count("entry_pos").alias("_n")).where(F.col("_n") == 0) \
        .select("bundle_id", F.lit("empty").alias("rule"), F.lit(None).cast("string").alias("detail"))
    unsupported = e.where(~F.coalesce(F.col("resource_type").isin(SUPPORTED_TYPES), F.lit(False))).select(
        "bundle_id", F.lit("unsupported-type").alias("rule"), F.col("resource_type").alias("detail"))
    w = Window.partitionBy("bundle_id", "identity").orderBy("entry_pos")
    dup = e.withColumn("_n", F.row_number().over(w)).where(F.col("_n") > 1).select(
        "bundle_id", F.lit("duplicate-identity").alias("rule"), F.col("identity").alias("detail"))
    present = parsed.groupBy("bundle_id").agg(F.collect_set("resource_type").alias("_types"))
    missing = present.select("bundle_id", F.explode(F.array_except(
        F.array(*[F.lit(t) for t in SUPPORTED_TYPES]), F.col("_types"))).alias("detail")) \
        .select("bundle_id", F.lit("missing-type").alias("rule"), "detail")
    patients = e.where(F.col("resource_type") == "Patient").select(
        "bundle_id", F.explode(F.array_compact(F.array(F.concat(F.lit("Patient/"), F.col("resource_id")),
                                                       F.col("full_url")))).alias("subject_reference")).distinct()
    refs = e.where((F.col("resource_type") != "Patient") & F.col("subject_reference").isNotNull()) \
        .select("bundle_id", "subject_reference").distinct()
    unresolved = refs.join(patients, ["bundle_id", "subject_reference"], "left_anti").select(
        "bundle_id", F.lit("unresolved-subject").alias("rule"), F.col("subject_reference").alias("detail"))
    return empty.unionByName(unsupported).unionByName(dup).unionByName(missing).unionByName(unresolved)


def validate_transactions(bundles: DataFrame, entries: DataFrame, references: DataFrame) -> DataFrame:
    """Transaction-bundle rule violations: ``(bundle_id, entry_pos, rule)``; entry_pos NULL for bundle rules."""
    unparsed = bundles.join(_parsed_bundle_ids(bundles), "bundle_id", "left_anti").select(
        "bundle_id", F.lit(None).cast("int").alias("entry_pos"), F.lit("unparseable").alias("rule"))
    parsed = entries.where("parse_ok")
    heads = parsed.groupBy("bundle_id").agg(F.first("bundle_type").alias("_type"), F.count("entry_pos").alias("_n"))
    bundle_rules = heads.select("bundle_id", F.explode(F.array_compact(F.array(
        F.when(~F.coalesce(F.col("_type") == "transaction", F.lit(False)), F.lit("type")),
        F.when(F.col("_n") == 0, F.lit("no-entries"))))).alias("rule")) \
        .select("bundle_id", F.lit(None).cast("int").alias("entry_pos"), "rule")
    e = parsed.where(F.col("entry_pos").isNotNull()).withColumn("identity", identity())
    wu = Window.partitionBy("bundle_id", "full_url").orderBy("entry_pos")
    wi = Window.partitionBy("bundle_id", "identity").orderBy("entry_pos")
    e = e.withColumn("_url_n", F.row_number().over(wu)).withColumn("_id_n", F.row_number().over(wi))
    request_ok = (F.col("request_method") == "PUT") & (
        F.col("request_url") == F.concat_ws("/", "resource_type", "resource_id"))
    entry_rules = e.select("bundle_id", "entry_pos", F.explode(F.array_compact(F.array(
        F.when(~F.coalesce(F.col("full_url").startswith("urn:uuid:"), F.lit(False)) | (F.col("_url_n") > 1),
               F.lit("full-url")),
        F.when(~F.coalesce(request_ok, F.lit(False)), F.lit("request")),
        F.when(~has_classification_tag(F.col("resource")), F.lit("untagged")),
        F.when(F.col("_id_n") > 1, F.lit("duplicate-identity"))))).alias("rule"))
    urls = e.select("bundle_id", F.col("full_url").alias("reference")).distinct()
    unresolved = references.where(F.col("reference").startswith("urn:uuid:")) \
        .join(urls, ["bundle_id", "reference"], "left_anti") \
        .select("bundle_id", "entry_pos", F.lit("unresolved").alias("rule"))
    return unparsed.unionByName(bundle_rules).unionByName(entry_rules).unionByName(unresolved)
