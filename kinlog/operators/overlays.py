"""National profile overlays of reviewed weekly bundles (New Zealand base, Japan core).

An overlay gives the bundle a new ID and declares a profile per resource
type; the Japan overlay also prepends the national vital-signs category to
Observations. Nothing else changes: no identifier, extension or coding is
inferred. Resources are edited as VARIANT maps, and every derived bundle is
checked against a fresh overlay of its source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlog.functions import jsonv
from kinlog.operators.bundles import has_classification_tag

NZ_PROFILE_BASE = "http://hl7.org.nz/fhir/StructureDefinition/"
NZ_NATIONAL_ID_SYSTEM = "https://standards.digital.health.nz/ns/nhi-id"
JP_PROFILE_BASE = "http://jpfhir.jp/fhir/core/StructureDefinition/"
JP_CATEGORY_SYSTEM = "http://jpfhir.jp/fhir/core/CodeSystem/JP_SimpleObservationCategory_CS"
JP_NATIONAL_PREFIX = "http://jpfhir.jp/"
# Expected resources per type in a reviewed weekly source bundle.
EXPECTED_SOURCE_COUNTS = {"Patient": 1, "MedicationStatement": 14, "Observation": 14, "CarePlan": 1}


@dataclass(frozen=True)
class ProfileSpec:
    """Bundle-ID suffix, profile URL per resource type and an optional category prepended to Observations."""
    suffix: str
    profiles: dict[str, str]
    observation_category: str | None = None
    national_prefix: str | None = None


NZ_BASE = ProfileSpec("-nzbase", {"Patient": NZ_PROFILE_BASE + "NzPatient",
                                  "MedicationStatement": NZ_PROFILE_BASE + "NzMedicationStatement"})
JP_CORE = ProfileSpec(
    "-jpcore",
    {"Patient": JP_PROFILE_BASE + "JP_Patient", "Observation": JP_PROFILE_BASE + "JP_Observation_VitalSigns"},
    observation_category='{"coding":[{"system":"' + JP_CATEGORY_SYSTEM
                         + '","code":"vital-signs","display":"Vital Signs"}]}',
    national_prefix=JP_NATIONAL_PREFIX,
)
# The overlays by the names under which their exports are stored.
OVERLAYS = {"nz-base": NZ_BASE, "jp-core": JP_CORE}


def validate_overlay_source(bundles: DataFrame, entries: DataFrame,
                            expected: dict[str, int] | None = None) -> DataFrame:
    """Reasons a bundle may not be overlaid: unparseable, untagged or profiled entries, unexpected type counts."""
    expected = expected or EXPECTED_SOURCE_COUNTS
    unparsed = entries.where(~F.col("parse_ok")).select(
        "bundle_id", F.lit(None).cast("int").alias("entry_pos"), F.lit("unparseable").alias("rule"),
        F.lit(None).cast("string").alias("detail"))
    e = entries.where("parse_ok AND entry_pos IS NOT NULL")
    profiled = F.coalesce(F.size(jsonv.get(F.col("resource"), "$.meta.profile", "array<variant>")), F.lit(0)) > 0
    per_entry = e.select("bundle_id", "entry_pos", F.explode(F.array_compact(F.array(
        F.when(~has_classification_tag(F.col("resource")), F.lit("untagged")),
        F.when(profiled, F.lit("already-profiled"))))).alias("rule")) \
        .withColumn("detail", F.lit(None).cast("string"))
    counts = e.groupBy("bundle_id", "resource_type").agg(F.count(F.lit(1)).alias("actual"))
    exp = entries.where("parse_ok").select("bundle_id").distinct().select(
        "bundle_id", F.explode(F.create_map(*[x for k, n in expected.items() for x in (F.lit(k), F.lit(n))]))
        .alias("resource_type", "expected"))
    j = exp.join(counts, ["bundle_id", "resource_type"], "full_outer")
    type_rows = j.select("bundle_id", F.coalesce("expected", F.lit(0)).alias("e"),
                         F.coalesce("actual", F.lit(0)).alias("a")).where(F.col("e") != F.col("a")).select(
        "bundle_id", F.lit(None).cast("int").alias("entry_pos"), F.lit("type-count").alias("rule"),
        F.concat(F.col("e").cast("string"), F.lit("/"), F.col("a").cast("string")).alias("detail"))
    return unparsed.unionByName(per_entry).unionByName(type_rows)


def eligible_sources(bundles: DataFrame, entries: DataFrame) -> DataFrame:
    """Entries of parseable transaction bundles with no overlay-source violation."""
    bad = validate_overlay_source(bundles, entries).select("bundle_id").distinct()
    return entries.where("parse_ok AND entry_pos IS NOT NULL AND bundle_type = 'transaction'") \
        .join(bad, "bundle_id", "left_anti")


def _with_profile(res: Column, profile: Column) -> Column:
    obj = jsonv.as_object(res)
    meta = F.coalesce(jsonv.get(res, "$.meta", "map<string,variant>"), F.create_map().cast("map<string,variant>"))
    new_meta = F.map_concat(F.map_filter(meta, lambda k, v: k != "profile"),
                            F.create_map(F.lit("profile"), F.to_variant_object(F.array(profile))))
    edited = F.map_concat(F.map_filter(obj, lambda k, v: k != "meta"),
                          F.create_map(F.lit("meta"), F.to_variant_object(new_meta)))
    return F.when(profile.isNull(), res).otherwise(F.to_variant_object(edited))


def _with_category(res: Column, category_json: str) -> Column:
    obj = jsonv.as_object(res)
    cats = F.coalesce(jsonv.get(res, "$.category", "array<variant>"), F.array().cast("array<variant>"))
    new = F.array_prepend(cats, F.parse_json(F.lit(category_json)))
    return F.to_variant_object(F.map_concat(F.map_filter(obj, lambda k, v: k != "category"),
                                            F.create_map(F.lit("category"), F.to_variant_object(new))))


def apply_overlay(sources: DataFrame, spec: ProfileSpec) -> DataFrame:
    """Derived entries: ``(source_bundle_id, derived_bundle_id, entry_pos, resource_type, resource_id, profile,
    full_url, resource)`` with the edited resource as VARIANT."""
    rt = F.col("resource_type")
    profile = F.element_at(F.create_map(*[x for k, v in spec.profiles.items() for x in (F.lit(k), F.lit(v))]), rt)
    res = _with_profile(F.col("resource"), profile)
    if spec.observation_category:
        res = F.when(rt == "Observation", _with_category(res, spec.observation_category)).otherwise(res)
    return sources.select(
        F.col("bundle_id").alias("source_bundle_id"),
        F.concat(F.col("bundle_id"), F.lit(spec.suffix)).alias("derived_bundle_id"),
        "entry_pos", "resource_type", "resource_id", profile.alias("profile"), "full_url",
        res.alias("resource"), F.col("resource").alias("source_resource"))


def overlaid_bundle(body: Column, spec: ProfileSpec) -> Column:
    """The whole derived bundle of a source bundle's JSON text, as JSON text; other members stay as they are."""
    def entry(e: Column) -> Column:
        res = jsonv.get(e, "$.resource")
        rt = jsonv.get(res, "$.resourceType", "string")
        profile = F.element_at(F.create_map(*[x for k, v in spec.profiles.items() for x in (F.lit(k), F.lit(v))]), rt)
        edited = _with_profile(res, profile)
        if spec.observation_category:
            edited = F.when(rt == "Observation", _with_category(edited, spec.observation_category)).otherwise(edited)
        return F.to_variant_object(F.map_concat(F.map_filter(jsonv.as_object(e), lambda k, v: k != "resource"),
                                                F.create_map(F.lit("resource"), edited)))

    bundle = jsonv.parse(body)
    derived_id = F.concat(jsonv.get(bundle, "$.id", "string"), F.lit(spec.suffix))
    entries = F.to_variant_object(F.transform(jsonv.get(bundle, "$.entry", "array<variant>"), entry))
    changed = F.create_map(F.lit("id"), derived_id.cast("variant"), F.lit("entry"), entries)
    return F.to_json(F.to_variant_object(F.map_concat(
        F.map_filter(jsonv.as_object(bundle), lambda k, v: ~k.isin("id", "entry")), changed)))


def without_profile(res: Column) -> Column:
    """The resource with meta.profile removed (and meta dropped when it becomes empty), as compact JSON."""
    obj = jsonv.as_object(res)
    meta = F.map_filter(F.coalesce(jsonv.get(res, "$.meta", "map<string,variant>"),
                                   F.create_map().cast("map<string,variant>")), lambda k, v: k != "profile")
    base = F.map_filter(obj, lambda k, v: k != "meta")
    edited = F.when(F.size(meta) > 0, F.map_concat(base, F.create_map(F.lit("meta"), F.to_variant_object(meta)))) \
        .otherwise(base)
    return F.to_json(F.to_variant_object(edited))


def nz_overlay_rows(derived: DataFrame) -> DataFrame:
    unchanged = without_profile(F.col("resource")) == without_profile(F.col("source_resource"))
    return derived.select("source_bundle_id", "derived_bundle_id", "entry_pos", "resource_type", "resource_id",
                          "profile", unchanged.alias("unchanged"))


def jp_overlay_rows(derived: DataFrame) -> DataFrame:
    is_obs = F.col("resource_type") == "Observation"
    cats = jsonv.get(F.col("resource"), "$.category", "array<variant>")
    return derived.select(
        "source_bundle_id", "derived_bundle_id", "entry_pos", "resource_type", "profile",
        F.when(is_obs, F.size(cats)).alias("n_categories"),
        F.when(is_obs, jsonv.get(F.col("resource"), "$.category[0].coding[0].system", "string"))
        .alias("first_category_system"))


def validate_overlay(derived: DataFrame, sources: DataFrame, spec: ProfileSpec, exports: DataFrame | None = None) -> DataFrame:
    """Violations of derived bundles: wrong or missing profile, changed counts, not equal to a fresh overlay.

    ``exports`` lists the derived bundles ``(source_bundle_id, derived_bundle_id)``, so that one without any entry is
    missed too; without it, those in ``derived`` are taken. A source may have several derived bundles.
    """
    exports = derived.select("source_bundle_id", "derived_bundle_id").distinct() if exports is None else exports
    fresh = apply_overlay(sources, spec).select(
        "source_bundle_id", "entry_pos", F.to_json(F.col("resource")).alias("_fresh")).join(exports, "source_bundle_id")
    want = F.element_at(F.create_map(*[x for k, v in spec.profiles.items() for x in (F.lit(k), F.lit(v))]),
                        F.col("resource_type"))
    have = jsonv.get(F.col("resource"), "$.meta.profile", "array<string>")
    d = derived.select("source_bundle_id", "derived_bundle_id", "entry_pos", "resource_type",
                       F.to_json(F.col("resource")).alias("_json"), want.alias("_want"), have.alias("_have"))
    j = d.join(fresh, ["source_bundle_id", "derived_bundle_id", "entry_pos"], "full_outer")
    profile_ok = F.when(F.col("_want").isNull(), F.coalesce(F.size("_have"), F.lit(0)) == 0) \
        .otherwise(F.coalesce(F.col("_have") == F.array(F.col("_want")), F.lit(False)))
    rules = F.array_compact(F.array(
        F.when(F.col("_json").isNull() | F.col("_fresh").isNull(), F.lit("entry-count")),
        F.when(F.col("_json").isNotNull() & ~profile_ok, F.lit("profile")),
        F.when(F.col("_json").isNotNull() & F.col("_fresh").isNotNull() & (F.col("_json") != F.col("_fresh")),
               F.lit("differs-from-overlay"))))
    return j.select("source_bundle_id", "derived_bundle_id", "entry_pos", F.explode(rules).alias("rule"))


def check_no_inference(derived: DataFrame, spec: ProfileSpec, nodes: DataFrame | None = None) -> DataFrame:
    """Inference violations: national identifiers, extensions, extra identifiers or codings, profile counts.

    ``nodes`` (optional) are JSON node rows ``(doc_id = derived_bundle_id, path, v)`` of the derived
    bundles, used to find national codings at any depth.
    """
    res = F.col("resource")
    rt = F.col("resource_type")
    identifiers = jsonv.get(res, "$.identifier", "array<variant>")
    id_systems = F.transform(identifiers, lambda i: jsonv.get(i, "$.system", "string"))
    temp_ids = F.size(F.filter(identifiers, lambda i: jsonv.get(i, "$.use", "string") == "temp"))
    rules = F.array_compact(F.array(
        F.when((rt == "Patient") & F.coalesce(F.size(jsonv.get(res, "$.extension", "array<variant>")) > 0,
                                              F.lit(False)), F.lit("patient-extension")),
        F.when((rt == "Patient") & F.coalesce(F.array_contains(id_systems, NZ_NATIONAL_ID_SYSTEM), F.lit(False)),
               F.lit("national-identifier")),
        F.when((rt == "Patient") & ~F.coalesce((F.size(identifiers) == 1) & (temp_ids == 1), F.lit(False)),
               F.lit("identifier-count")),
        F.when((rt == "MedicationStatement")
               & jsonv.get(res, "$.medicationCodeableConcept.coding", "variant").isNotNull(),
               F.lit("medication-coding")),
    ))
    per_entry = derived.select("derived_bundle_id", "entry_pos", F.explode(rules).alias("rule"))
    counts = derived.groupBy("derived_bundle_id").agg(*[
        F.count_if(F.col("profile") == p).alias(f"_{t}") for t, p in spec.profiles.items()],
        *[F.count_if(rt == t).alias(f"_n_{t}") for t in spec.profiles])
    bad_counts = counts.select("derived_bundle_id", F.explode(F.array_compact(F.array(*[
        F.when(F.col(f"_{t}") != F.col(f"_n_{t}"), F.lit(f"profile-count:{t}")) for t in spec.profiles])))
        .alias("rule")).select("derived_bundle_id", F.lit(None).cast("int").alias("entry_pos"), "rule")
    out = per_entry.unionByName(bad_counts)
    if spec.national_prefix and nodes is not None:
        strings = nodes.where(F.col("path").endswith(".system")).select(
            F.col("doc_id").alias("derived_bundle_id"), "path",
            F.try_variant_get(F.col("v"), "$", "string").alias("system"))
        allowed_path = F.col("path").rlike(r"^\$\.entry\[[0-9]+\]\.resource\.category\[0\]\.coding\[0\]\.system$")
        national = strings.where(F.col("system").startswith(spec.national_prefix)
                                 & ~(allowed_path & (F.col("system") == JP_CATEGORY_SYSTEM)))
        out = out.unionByName(national.select(
            "derived_bundle_id", F.regexp_extract("path", r"^\$\.entry\[([0-9]+)\]", 1).try_cast("int")
            .alias("entry_pos"), F.lit("national-coding").alias("rule")))
    return out


def derived_bundle_json(derived: DataFrame) -> DataFrame:
    """The derived bundles as JSON text: ``(derived_bundle_id, source_bundle_id, body)``."""
    entries = derived.select("derived_bundle_id", "source_bundle_id", "entry_pos", F.to_variant_object(F.struct(
        F.col("full_url").alias("fullUrl"), F.col("resource").alias("resource"),
        F.struct(F.lit("PUT").alias("method"),
                 F.concat_ws("/", "resource_type", "resource_id").alias("url")).alias("request"))).alias("e"))
    per = entries.groupBy("derived_bundle_id", "source_bundle_id").agg(
        F.array_sort(F.collect_list(F.struct("entry_pos", "e")),
                     lambda a, b: F.signum(a["entry_pos"] - b["entry_pos"]).cast("int")).alias("es"))
    body = F.to_json(F.to_variant_object(F.struct(
        F.lit("Bundle").alias("resourceType"), F.col("derived_bundle_id").alias("id"),
        F.lit("transaction").alias("type"), F.transform("es", lambda x: x["e"]).alias("entry"))))
    return per.select("derived_bundle_id", "source_bundle_id", body.alias("body"))
