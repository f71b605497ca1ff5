"""National profile overlay jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlog.functions.ids import sha256_hex
from kinlog.operators import bundles as B
from kinlog.operators import jsonpaths as J
from kinlog.operators import overlays as O
from kinlog.session import materialize, run_dir
from kinlog.sources import read_table


def _inputs(spark: SparkSession, tables_dir: str):
    bundles = read_table(spark, tables_dir, "fhir_bundles")
    entries = materialize(B.bundle_entries(bundles))
    return bundles, entries


def validate_overlay_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    bundles, entries = _inputs(spark, tables_dir)
    return O.validate_overlay_source(bundles, entries)


def overlay_job(bundles: DataFrame, entries: DataFrame, spec: O.ProfileSpec, out_dir: str) -> DataFrame:
    """Validate sources, derive the overlay, check it, and write derived bundles with a manifest.

    Refuses to write when a derived bundle breaks the overlay or no-inference rules.
    """
    spark = bundles.sparkSession
    sources = O.eligible_sources(bundles, entries)
    derived = materialize(O.apply_overlay(sources, spec))
    bodies = O.derived_bundle_json(derived)
    nodes = J.json_nodes(bodies, "derived_bundle_id", "body")
    problems = O.validate_overlay(derived, sources, spec).select("derived_bundle_id", "rule").unionByName(
        O.check_no_inference(derived, spec, nodes).select("derived_bundle_id", "rule"))
    if not problems.isEmpty():
        raise ValueError("derived profile bundles break the overlay rules")
    bodies.write.mode("overwrite").parquet(f"{out_dir}/bundles")
    src_digest = bundles.select(F.col("bundle_id").alias("source_bundle_id"), sha256_hex(F.col("body")).alias("source_sha256"))
    spark.read.parquet(f"{out_dir}/bundles").join(src_digest, "source_bundle_id").select(
        "derived_bundle_id", "source_bundle_id", "source_sha256", sha256_hex(F.col("body")).alias("sha256")) \
        .write.mode("overwrite").parquet(f"{out_dir}/manifest")
    return derived


def overlay_nz_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    bundles, entries = _inputs(spark, tables_dir)
    return O.nz_overlay_rows(overlay_job(bundles, entries, O.NZ_BASE, run_dir(spark, "overlay_nz_base")))


def overlay_jp_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    bundles, entries = _inputs(spark, tables_dir)
    return O.jp_overlay_rows(overlay_job(bundles, entries, O.JP_CORE, run_dir(spark, "overlay_jp_core")))


def validate_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored national-profile exports, entry by entry, against a fresh overlay of their source.

    An export of a source that is missing or may not be overlaid has the one rule ``source-not-accepted``, and one
    that can't be parsed ``unparseable``.
    """
    bundles = read_table(spark, tables_dir, "fhir_bundles").select(F.col("bundle_path").alias("bundle_id"), "body")
    sources = materialize(O.eligible_sources(bundles, materialize(B.bundle_entries(bundles))))
    stored = read_table(spark, tables_dir, "derived_bundles")
    entries = materialize(B.bundle_entries(stored.select(F.col("derived_path").alias("bundle_id"), "body")))
    stored = stored.select("overlay", F.col("source_path").alias("source_bundle_id"), F.col("derived_path").alias("derived_bundle_id"))
    accepted = sources.select(F.col("bundle_id").alias("source_bundle_id")).distinct()
    unread = entries.where("not parse_ok").select(F.col("bundle_id").alias("derived_bundle_id"))
    whole = lambda df, rule: df.select("source_bundle_id", "derived_bundle_id", F.lit(None).cast("int").alias("entry_pos"), F.lit(rule).alias("rule"))
    out = whole(stored.join(accepted, "source_bundle_id", "left_anti"), "source-not-accepted") \
        .unionByName(whole(stored.join(unread, "derived_bundle_id", "left_semi"), "unparseable"))
    checked = stored.join(accepted, "source_bundle_id", "left_semi").join(unread, "derived_bundle_id", "left_anti")
    for name, spec in O.OVERLAYS.items():
        exports = checked.where(F.col("overlay") == name).drop("overlay")
        derived = entries.where("entry_pos is not null").withColumnRenamed("bundle_id", "derived_bundle_id").join(exports, "derived_bundle_id")
        out = out.unionByName(O.validate_overlay(derived, sources, spec, exports))
    return out


def check_nz_no_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    bundles, entries = _inputs(spark, tables_dir)
    derived = O.apply_overlay(O.eligible_sources(bundles, entries), O.NZ_BASE)
    return O.check_no_inference(derived, O.NZ_BASE)


def check_jp_no_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    bundles, entries = _inputs(spark, tables_dir)
    derived = materialize(O.apply_overlay(O.eligible_sources(bundles, entries), O.JP_CORE))
    nodes = J.json_nodes(O.derived_bundle_json(derived), "derived_bundle_id", "body")
    return O.check_no_inference(derived, O.JP_CORE, nodes)
