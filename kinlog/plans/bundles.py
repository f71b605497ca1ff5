"""FHIR bundle fact, finding, readiness and summary-review jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlog.operators import bundles as B
from kinlog.operators import jsonpaths as J
from kinlog.operators import summaries as S
from kinlog.session import materialize, run_dir
from kinlog.sources import read_table


def _bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fhir_bundles")


def _analyzed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.analyze_entries(B.bundle_entries(_bundles(spark, tables_dir)))


def _shared_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analyzed entry table, materialized once for jobs that run many rules over it."""
    return materialize(_analyzed(spark, tables_dir))


def read_bundle_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.read_bundle_entries(_bundles(spark, tables_dir))


def assign_stable_ids(spark: SparkSession, tables_dir: str, base_url: str = B.BASE_URL) -> DataFrame:
    e = B.bundle_entries(_bundles(spark, tables_dir)).where(
        "parse_ok AND entry_pos IS NOT NULL AND resource_type IS NOT NULL AND resource_id IS NOT NULL")
    return e.select("bundle_id", "entry_pos", "resource_type", "resource_id",
                    B.entry_uuid(F.col("resource_type"), F.col("resource_id"), base_url).alias("entry_uuid"),
                    B.stable_fact_id(F.col("resource_type"), F.col("resource_id"), base_url).alias("fact_uuid"))


def extract_observation_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.observation_facts(_analyzed(spark, tables_dir)).drop("identity")


def extract_medication_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.medication_facts(_analyzed(spark, tables_dir)).drop("identity", "date_asserted", "timing_event")


def find_invalid_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.invalid_resources(_analyzed(spark, tables_dir))


def find_missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.missing_values(_analyzed(spark, tables_dir))


def find_duplicate_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.duplicate_identities(_analyzed(spark, tables_dir))


def find_duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.duplicate_events(_analyzed(spark, tables_dir))


def find_unit_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.unit_mismatches(_analyzed(spark, tables_dir))


def find_unresolved_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.unresolved_references(_analyzed(spark, tables_dir))


def find_contradictory_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.contradictory_statuses(_analyzed(spark, tables_dir))


def find_conflicting_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.conflicting_timestamps(_analyzed(spark, tables_dir))


def find_injection_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.injection_signals(_analyzed(spark, tables_dir))


def fact_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.fact_coverage(_analyzed(spark, tables_dir), _bundles(spark, tables_dir))


def bundle_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bundle_readiness(_shared_analysis(spark, tables_dir), _bundles(spark, tables_dir))


def report_bundle_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All findings in one table, for whoever has to judge a bundle's summary."""
    return B.bundle_findings(_shared_analysis(spark, tables_dir), _bundles(spark, tables_dir))


def weekly_medication_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.weekly_medication_facts(_analyzed(spark, tables_dir))


def weekly_observation_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.weekly_observation_facts(_analyzed(spark, tables_dir))


def citable_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.citable_facts(_analyzed(spark, tables_dir))


def trace_fact_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where in its resource each figure and text of a citable fact stands."""
    return B.fact_values(_shared_analysis(spark, tables_dir))


def audit_fact_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.audit_fact_lineage(_shared_analysis(spark, tables_dir))


def _review_inputs(spark: SparkSession, tables_dir: str):
    bundles = _bundles(spark, tables_dir)
    analyzed = _shared_analysis(spark, tables_dir)
    return bundles, analyzed, B.citable_facts(analyzed), S.candidate_statements(bundles)


def check_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, facts, st = _review_inputs(spark, tables_dir)
    return S.check_citations(st, facts)


def screen_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, facts, st = _review_inputs(spark, tables_dir)
    return S.screen_claims(S.passing_statements(st, S.check_citations(st, facts)))


def check_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, facts, st = _review_inputs(spark, tables_dir)
    return S.check_numbers(S.passing_statements(st, S.check_citations(st, facts)), facts)


def check_mandatory_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, analyzed, facts, st = _review_inputs(spark, tables_dir)
    passing = S.passing_statements(st, S.check_citations(st, facts))
    return S.check_mandatory_citations(st, passing, analyzed)


def gate_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    bundles, analyzed, _, st = _review_inputs(spark, tables_dir)
    return S.gate_summaries(st, B.bundle_readiness(analyzed, bundles))


def summary_review_job(bundles: DataFrame, out_dir: str) -> DataFrame:
    """Review every stored draft against its bundle's facts; write facts, findings and verdicts.

    Facts and readiness feed several checks, so each is written once and
    read back instead of being recomputed per check.
    """
    spark = bundles.sparkSession
    analyzed = materialize(B.analyze_entries(B.bundle_entries(bundles)))
    facts = B.citable_facts(analyzed)
    facts.write.mode("overwrite").parquet(f"{out_dir}/facts")
    facts = spark.read.parquet(f"{out_dir}/facts")
    readiness = B.bundle_readiness(analyzed, bundles)
    readiness.write.mode("overwrite").parquet(f"{out_dir}/readiness")
    readiness = spark.read.parquet(f"{out_dir}/readiness")
    verdicts = S.review_drafts(S.candidate_statements(bundles), facts, analyzed, readiness, keep=materialize)
    verdicts.write.mode("overwrite").parquet(f"{out_dir}/verdicts")
    return spark.read.parquet(f"{out_dir}/verdicts")


def grounded_summary_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary_review_job(_bundles(spark, tables_dir), run_dir(spark, "grounded_summary_review"))


def render_fact_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    bundles = _bundles(spark, tables_dir)
    analyzed = _shared_analysis(spark, tables_dir)
    return S.render_fact_statements(B.observation_facts(analyzed), B.medication_facts(analyzed),
                                    B.bundle_readiness(analyzed, bundles))


def resource_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.resource_type_counts(B.bundle_entries(_bundles(spark, tables_dir)))


def validate_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.validate_collections(B.bundle_entries(_bundles(spark, tables_dir)))


def flatten_json_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return J.flatten_json_paths(_bundles(spark, tables_dir))


def rewrite_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    bundles = _bundles(spark, tables_dir)
    return J.rewrite_references(bundles, B.bundle_entries(bundles))


def validate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    bundles = _bundles(spark, tables_dir)
    return B.validate_transactions(bundles, B.bundle_entries(bundles), J.reference_nodes(bundles))
