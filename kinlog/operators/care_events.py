"""Care events exchanged between a bowel diary and the ledger.

Export turns diary logs into care-event envelopes; import rolls valid events
up to daily Bowel and Movi values, keeping "confirmed none" (0) apart from
"not recorded" (NULL). Validation, corrections, consent and withdrawal work
on the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinlog.functions import jsonv
from kinlog.functions.ids import sha1_prefix

SCHEMA_VERSION = "care-event/v1"
REQUIRED_KEYS = [
    "schemaVersion", "eventId", "eventType", "source", "patientId", "careTeamId", "occurredAt", "recordedAt",
    "localDate", "payload", "missingness", "provenance", "consentScope", "exportVersion",
]
OPTIONAL_KEYS = ["actorId", "actorRole", "correction"]
EVENT_TYPES = [
    "medication_taken", "medication_missed", "bowel_movement", "movicol_taken", "daily_condition_logged",
    "location_changed", "weather_observed", "indoor_temperature_observed",
]
ACTOR_ROLES = ["patient", "caregiver", "family", "staff", "system"]
MISSINGNESS = [
    "observed", "confirmed_none", "not_recorded", "not_applicable", "unknown", "source_unavailable", "excluded",
]
CONSENT_SCOPES = ["care_support", "personal_review", "research_aggregate", "none"]
PROVENANCE_KEYS = ["source", "sourceRecordId", "recordedAt", "exportedAt", "transformVersion"]
CORRECTION_STATUSES = ["original", "corrected", "voided"]
LOCAL_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

LOCAL_OFFSET = "+09:00"
NONE_TIME = "23:59"
TRANSFORM_VERSION = "bowel-diary-export/0.1"
EXPORT_VERSION = "1.0.0"


_EVENT_ARRAY = ("array<struct<event_type:string,missingness:string,source_record_id:string,time:string,"
                "bristol:int,volume_ml:int,dose_sachets:int>>")


def _event(kind: str, log_day: Column, i: Column | None, missing: str, suffix: str, bristol=None, volume=None,
           dose=None, time: Column | None = None) -> Column:
    rid = F.concat(log_day["date"], F.lit(suffix), i.cast("string")) if i is not None else \
        F.concat(log_day["date"], F.lit(suffix))
    return F.struct(
        F.lit(kind).alias("event_type"),
        F.lit(missing).alias("missingness"),
        rid.alias("source_record_id"),
        (time if time is not None else F.lit(NONE_TIME)).alias("time"),
        (bristol if bristol is not None else F.lit(None).cast("int")).alias("bristol"),
        (volume if volume is not None else F.lit(None).cast("int")).alias("volume_ml"),
        (dose if dose is not None else F.lit(None).cast("int")).alias("dose_sachets"),
    )


def export_care_events(logs: DataFrame) -> DataFrame:
    """Care events of every diary log: one per movement or one confirmed-none per day, one per dose.

    Repeated dates are separate day elements. Event IDs are ``gp-`` and 12
    hex digits of SHA-1 over ``source|patientId|source_record_id``, so the
    same diary entry always gets the same ID.
    """
    days = logs.select("log_id", "patientId", "careTeamId", "source", F.explode("days").alias("d"))
    bms = F.col("d.bowelMovements")
    movi = F.col("d.movicol")
    bm_events = F.when(
        F.coalesce(F.size(bms), F.lit(-1)) > 0,
        F.transform(bms, lambda b, i: _event("bowel_movement", F.col("d"), i, "observed", "#bm",
                                             bristol=b["bristol"], volume=b["volumeMl"], time=b["time"])),
    ).otherwise(F.array(_event("bowel_movement", F.col("d"), None, "confirmed_none", "#bm-none")))
    movi_events = F.coalesce(
        F.transform(movi, lambda m, i: _event("movicol_taken", F.col("d"), i, "observed", "#movi",
                                              dose=F.coalesce(m["doseSachets"], F.lit(1)), time=m["time"])),
        F.array().cast(_EVENT_ARRAY),
    )
    ev = days.select("log_id", "patientId", "careTeamId", "source", F.col("d.date").alias("local_date"),
                     F.inline(F.concat(bm_events, movi_events)))
    return ev.select(
        F.concat(F.lit("gp-"), sha1_prefix(F.concat_ws("|", "source", "patientId", "source_record_id")))
        .alias("event_id"),
        "log_id",
        F.col("patientId").alias("patient_id"),
        F.col("careTeamId").alias("care_team_id"),
        "event_type",
        "local_date",
        F.concat(F.col("local_date"), F.lit("T"), F.col("time"), F.lit(":00" + LOCAL_OFFSET)).alias("occurred_at"),
        "missingness",
        "source_record_id",
        "bristol",
        "volume_ml",
        "dose_sachets",
        F.col("source"),
    )


def envelope_json(events: DataFrame, exported_at: Column, transform_version: str = TRANSFORM_VERSION) -> DataFrame:
    """The care-event/v1 envelope of each exported event as JSON text (``event_id``, ``body``)."""
    payload = (
        F.when(F.col("event_type") == "movicol_taken",
               F.to_json(F.struct(F.col("dose_sachets").alias("doseSachets"), F.col("_t").alias("time"))))
        .when(F.col("missingness") == "observed",
              F.to_json(F.struct(F.col("bristol"), F.col("volume_ml").alias("volumeMl"), F.col("_t").alias("time")),
                        {"ignoreNullFields": "false"}))
        .otherwise(F.lit("{}"))
    )
    body = F.to_json(F.struct(
        F.lit(SCHEMA_VERSION).alias("schemaVersion"),
        F.col("event_id").alias("eventId"),
        F.col("event_type").alias("eventType"),
        F.col("source"),
        F.col("patient_id").alias("patientId"),
        F.col("care_team_id").alias("careTeamId"),
        F.lit("caregiver").alias("actorRole"),
        F.col("occurred_at").alias("occurredAt"),
        F.col("occurred_at").alias("recordedAt"),
        F.col("local_date").alias("localDate"),
        F.parse_json(payload).alias("payload"),
        F.col("missingness"),
        F.struct(F.col("source"), F.col("source_record_id").alias("sourceRecordId"),
                 F.col("occurred_at").alias("recordedAt"), exported_at.alias("exportedAt"),
                 F.lit(transform_version).alias("transformVersion")).alias("provenance"),
        F.lit("care_support").alias("consentScope"),
        F.lit(EXPORT_VERSION).alias("exportVersion"),
    ))
    return events.withColumn("_t", F.substring(F.col("occurred_at"), 12, 5)).select("event_id", body.alias("body"))


def _violations(checks: list[Column]) -> Column:
    return F.array_compact(F.array(*checks))


def _v(rule: str, field: Column | str | None) -> Column:
    f = F.lit(field) if isinstance(field, str) or field is None else field
    return F.struct(F.lit(rule).alias("rule"), f.cast("string").alias("field"))


def validate_care_events(events: DataFrame, body_col: str = "body", id_col: str = "event_row_id") -> DataFrame:
    """One row per contract violation of each care-event body: ``(id, rule, field)``.

    Checks key presence and unknown keys, the version constant, the four
    enumerations, the local-date pattern, an object payload and a closed
    provenance object; a present correction must have a known status.
    """
    # Parse once into an object map; the rules below only read this column.
    staged = events.select(id_col, jsonv.as_object(jsonv.parse(F.col(body_col))).alias("_obj"))
    obj = F.col("_obj")
    keys = F.map_keys(obj)
    allowed = F.array(*[F.lit(k) for k in REQUIRED_KEYS + OPTIONAL_KEYS])

    def has(k: str) -> Column:
        return F.array_contains(keys, F.lit(k))

    def s(k: str) -> Column:
        return jsonv.text_of(F.element_at(obj, F.lit(k)))

    def enum(k: str, members: list[str]) -> Column:
        return F.when(has(k) & ~F.coalesce(s(k).isin(members), F.lit(False)), _v("bad-enum", k))

    prov = jsonv.as_object(F.element_at(obj, F.lit("provenance")))
    prov_ok = prov.isNotNull() & (F.array_sort(F.map_keys(prov)) == F.array_sort(
        F.array(*[F.lit(k) for k in PROVENANCE_KEYS])))
    corr = jsonv.as_object(F.element_at(obj, F.lit("correction")))
    corr_status = jsonv.text_of(F.element_at(corr, F.lit("status")))
    checks = [F.when(~has(k), _v("missing-key", k)) for k in REQUIRED_KEYS]
    checks += [
        F.when(has("schemaVersion") & ~F.coalesce(s("schemaVersion") == SCHEMA_VERSION, F.lit(False)),
               _v("bad-enum", "schemaVersion")),
        enum("eventType", EVENT_TYPES),
        enum("missingness", MISSINGNESS),
        enum("consentScope", CONSENT_SCOPES),
        enum("actorRole", ACTOR_ROLES),
        F.when(has("localDate") & ~F.coalesce(s("localDate").rlike(LOCAL_DATE_PATTERN), F.lit(False)),
               _v("bad-date", "localDate")),
        F.when(has("payload") & jsonv.as_object(F.element_at(obj, F.lit("payload"))).isNull(),
               _v("bad-payload", "payload")),
        F.when(has("provenance") & ~prov_ok, _v("bad-provenance", "provenance")),
        F.when(F.element_at(corr, F.lit("status")).isNotNull() & ~F.coalesce(corr_status.isin(CORRECTION_STATUSES), F.lit(False)),
               _v("bad-enum", "correction.status")),
    ]
    unknown = F.transform(F.array_sort(F.array_except(keys, allowed)), lambda k: _v("unknown-key", k))
    found = F.when(obj.isNull(), F.array(_v("not-object", None))).otherwise(
        F.concat(_violations(checks), unknown))
    return staged.select(id_col, F.explode(found).alias("x")).select(id_col, "x.rule", "x.field")


def accepted_events(events: DataFrame) -> DataFrame:
    """Valid events, identical redeliveries once: the typed envelope plus ``received_at`` and ``body``."""
    bad = validate_care_events(events).select("event_row_id").distinct()
    ok = events.join(bad, "event_row_id", "left_anti").select(
        "event_row_id", "received_at", "body", jsonv.parse(F.col("body")).alias("_v"))
    v = F.col("_v")
    typed = ok.select(
        "event_row_id", "received_at", "body",
        jsonv.get(v, "$.eventId", "string").alias("event_id"),
        jsonv.get(v, "$.patientId", "string").alias("patient_id"),
        jsonv.get(v, "$.eventType", "string").alias("event_type"),
        jsonv.get(v, "$.localDate", "string").alias("local_date"),
        jsonv.get(v, "$.missingness", "string").alias("missingness"),
        jsonv.get(v, "$.consentScope", "string").alias("consent_scope"),
        jsonv.get(v, "$.correction.status", "string").alias("correction_status"),
        jsonv.get(v, "$.correction.supersedesEventId", "string").alias("supersedes"),
        jsonv.get(v, "$.payload.doseSachets", "double").alias("dose_sachets"),
    )
    # All other columns follow from the body; of identical deliveries the latest time counts.
    rest = [F.first(c).alias(c) for c in typed.columns if c not in ("event_row_id", "received_at", "event_id", "body")]
    return typed.groupBy("event_id", "body").agg(F.min("event_row_id").alias("event_row_id"), F.max("received_at").alias("received_at"), *rest)


def import_care_events(events: DataFrame, accepted: DataFrame | None = None) -> DataFrame:
    """Daily Bowel and Movi per patient from accepted events; absence stays NULL, confirmed none is 0."""
    acc = accepted if accepted is not None else accepted_events(events)
    bm_obs = (F.col("event_type") == "bowel_movement") & (F.col("missingness") == "observed")
    bm_none = (F.col("event_type") == "bowel_movement") & (F.col("missingness") == "confirmed_none")
    movi = (F.col("event_type") == "movicol_taken") & (F.col("missingness") == "observed")
    agg = acc.groupBy("patient_id", F.col("local_date").try_cast("date").alias("local_date")).agg(
        F.count_if(bm_obs).alias("_obs"), F.count_if(bm_none).alias("_none"), F.count_if(movi).alias("_movi"),
        F.sum(F.when(movi, F.coalesce(F.col("dose_sachets").cast("bigint"), F.lit(0)))).alias("_doses"))
    return agg.select(
        "patient_id", "local_date",
        F.when(F.col("_obs") > 0, F.col("_obs")).when(F.col("_none") > 0, F.lit(0)).cast("bigint").alias("Bowel"),
        F.when(F.col("_movi") > 0, F.col("_doses")).cast("bigint").alias("Movi"),
    )


def current_events(events: DataFrame, use: str = "research_aggregate", accepted: DataFrame | None = None) -> DataFrame:
    """Accepted events that are neither superseded nor voided and whose consent covers ``use``.

    When one event ID has several bodies, the latest received wins. An event
    is superseded when another accepted event of the same patient names it in
    ``correction.supersedesEventId``.
    """
    acc = accepted if accepted is not None else accepted_events(events)
    latest = acc.groupBy("event_id").agg(F.max_by(F.struct(*[c for c in acc.columns if c != "event_id"]),
                                                  F.struct("received_at", "event_row_id")).alias("e")) \
        .select("event_id", "e.*")
    pointers = latest.where(F.col("supersedes").isNotNull()).select(
        "patient_id", F.col("supersedes").alias("event_id")).distinct()
    alive = latest.join(pointers, ["patient_id", "event_id"], "left_anti") \
        .where(~F.coalesce(F.col("correction_status") == "voided", F.lit(False)))
    if use == "care_support":
        consent = F.col("consent_scope") != "none"
    else:
        consent = F.col("consent_scope") == use
    return alive.where(consent)


def apply_corrections_and_consent(events: DataFrame, use: str = "research_aggregate",
                                  accepted: DataFrame | None = None) -> DataFrame:
    return current_events(events, use, accepted).select("event_id", "patient_id", "event_type", "local_date", "missingness",
                                              "consent_scope")


def daily_care_event_counts(events: DataFrame, accepted: DataFrame | None = None) -> DataFrame:
    """Distinct current events per patient, day, type and missingness state (care-support use)."""
    return (
        current_events(events, "care_support", accepted)
        .groupBy("patient_id", "local_date", "event_type", "missingness")
        .agg(F.count_distinct("event_id").alias("n"))
    )


def research_cells(events: DataFrame, subjects: DataFrame) -> DataFrame:
    """Counts of consented events per pseudonym, day, type and missingness; one row without pseudonym counts the rest.

    A person is named only by a pseudonym that is their only one and nobody else's.
    """
    pairs = subjects.where(F.col("pseudonym").rlike(r"(?U)\S")).select("patient_id", "pseudonym").distinct()
    shared = pairs.groupBy("pseudonym").count().where("count > 1").select("pseudonym")
    several = pairs.groupBy("patient_id").count().where("count > 1").select("patient_id")
    names = pairs.join(shared, "pseudonym", "left_anti").join(several, "patient_id", "left_anti")
    named = current_events(events, "research_aggregate").join(names, "patient_id", "left")
    keys = [F.when(F.col("pseudonym").isNotNull(), F.col(c)).alias(c) for c in ("local_date", "event_type", "missingness")]
    return named.groupBy("pseudonym", *keys).agg(F.count(F.lit(1)).alias("n_events"))


# Caregiver observation contract: constants, enumerations and patterns.
OBSERVATION_SCHEMA_VERSION = "caregiver-observation/v1"
OBSERVATION_EVENT_TYPE = "caregiver_observation"
OBSERVATION_TYPES = ["fall", "assistance_required"]
OBSERVATION_MISSINGNESS = ["observed", "confirmed_none", "not_recorded"]
OBSERVATION_CONSENT = ["personal_review", "research_aggregate"]
OBSERVATION_ID_PATTERN = r"^synthetic-caregiver-[a-z0-9-]+$"
OBSERVATION_REQUIRED = [
    "schemaVersion", "eventId", "eventType", "observationType", "occurred", "observedAt", "recordedAt",
    "actorRole", "missingness", "provenance", "consentScope",
]
OBSERVATION_PROVENANCE_SOURCE = "care-app"
OBSERVATION_TRANSFORM_VERSION = "care-app-caregiver-observation/v1"


def validate_caregiver_observations(records: DataFrame) -> DataFrame:
    """One row per failed key of each caregiver observation document: ``(record_path, rule)``."""
    docs = records.where(F.col("record_path").startswith("observations/")).select(
        "record_path", jsonv.as_object(jsonv.parse(F.col("body"))).alias("_obj"))
    obj = F.col("_obj")
    keys = F.map_keys(obj)

    def val(k: str) -> Column:
        return F.element_at(obj, F.lit(k))

    def s(k: str) -> Column:
        return jsonv.text_of(val(k))

    def present_bad(k: str, ok: Column) -> Column:
        return F.when(F.array_contains(keys, F.lit(k)) & ~F.coalesce(ok, F.lit(False)), F.lit(k))

    prov = jsonv.as_object(val("provenance"))
    prov_ok = (
        prov.isNotNull()
        & (F.array_sort(F.map_keys(prov)) == F.array(F.lit("source"), F.lit("sourceRecordId"), F.lit("transformVersion")))
        & (jsonv.text_of(F.element_at(prov, F.lit("source"))) == OBSERVATION_PROVENANCE_SOURCE)
        & (F.length(jsonv.text_of(F.element_at(prov, F.lit("sourceRecordId")))) > 0)
        & (jsonv.text_of(F.element_at(prov, F.lit("transformVersion"))) == OBSERVATION_TRANSFORM_VERSION)
    )
    checks = [F.when(~F.array_contains(keys, F.lit(k)), F.lit(k)) for k in OBSERVATION_REQUIRED]
    checks += [
        present_bad("schemaVersion", s("schemaVersion") == OBSERVATION_SCHEMA_VERSION),
        present_bad("eventId", s("eventId").rlike(OBSERVATION_ID_PATTERN)),
        present_bad("eventType", s("eventType") == OBSERVATION_EVENT_TYPE),
        present_bad("observationType", s("observationType").isin(OBSERVATION_TYPES)),
        present_bad("occurred", jsonv.is_boolean(val("occurred"))),
        present_bad("observedAt", jsonv.is_string(val("observedAt"))),
        present_bad("recordedAt", jsonv.is_string(val("recordedAt"))),
        present_bad("actorRole", s("actorRole") == "caregiver"),
        present_bad("actorId", s("actorId").rlike(OBSERVATION_ID_PATTERN)),
        present_bad("missingness", s("missingness").isin(OBSERVATION_MISSINGNESS)),
        present_bad("provenance", prov_ok),
        present_bad("consentScope", s("consentScope").isin(OBSERVATION_CONSENT)),
    ]
    allowed = F.array(*[F.lit(k) for k in OBSERVATION_REQUIRED + ["actorId"]])
    unknown = F.array_sort(F.array_except(keys, allowed))
    found = F.when(obj.isNull(), F.array(F.lit("not-object"))).otherwise(
        F.concat(F.array_compact(F.array(*checks)), unknown))
    return docs.select("record_path", F.explode(found).alias("rule"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k_col: Column, max_k: int,
                    salt: Column, salts: int = 64) -> DataFrame:
    """The first ``k_col`` rows (at most ``max_k``) of each group by ``order``, with a ``rank`` from 1.

    Ranks first within ``(group, salt)`` buckets and keeps at most ``max_k``
    per bucket, so a group holding a large share of all rows is split over
    many tasks before the final, bounded ranking.
    """
    staged = df.withColumn("_salt", F.pmod(salt, F.lit(salts)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    pre = staged.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= max_k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    ranked = pre.withColumn("rank", F.row_number().over(w2))
    return ranked.where(F.col("rank") <= k_col).drop("_salt", "_r1")


def review_sample(records: DataFrame, share: float = 0.1, min_k: int = 1, max_k: int = 20) -> DataFrame:
    """A reproducible review sample per patient: the ceil(share * n) records (clamped) with the smallest path hash."""
    rec = records.select("record_path", F.split("record_path", "/").getItem(1).alias("patient_id"),
                         F.sha2(F.encode("record_path", "UTF-8"), 256).alias("_h"))
    n = rec.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_n"))
    k = F.least(F.greatest(F.ceil(F.col("_n") * F.lit(share)), F.lit(min_k)), F.lit(max_k))
    rec = rec.join(n, "patient_id").withColumn("_k", k)
    out = top_k_per_group(rec, ["patient_id"], [F.col("_h")], F.col("_k"), max_k,
                          F.conv(F.substring("_h", 1, 6), 16, 10).cast("bigint"))
    return out.select("record_path", "patient_id", F.col("rank").cast("int"))
