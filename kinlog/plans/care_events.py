"""Care-event and withdrawal jobs over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlog.functions.dates import local_time
from kinlog.operators import care_events as C
from kinlog.operators import erasure as E
from kinlog.operators.ledger import with_log_date
from kinlog.session import drop_intermediates, materialize, run_dir
from kinlog.sources import LEDGER_COLUMNS, read_table
from kinlog.sources.tables import table_path


def export_events_job(logs: DataFrame, out_dir: str) -> DataFrame:
    """Export diary logs as care events, check every envelope against the contract, write JSON lines.

    Refuses to write when any exported envelope breaks the contract.
    """
    events = C.export_care_events(logs)
    exported_at = F.regexp_replace(F.substring(local_time(F.col("exported_at"), C.LOCAL_OFFSET).cast("string"), 1, 19),
                                   " ", "T")
    with_time = events.join(logs.select("log_id", F.concat(exported_at, F.lit(C.LOCAL_OFFSET)).alias("_x")),
                            "log_id")
    bodies = C.envelope_json(with_time, F.col("_x"), C.TRANSFORM_VERSION)
    bad = C.validate_care_events(bodies.withColumnRenamed("event_id", "event_row_id"))
    if not bad.isEmpty():
        raise ValueError("exported care events break the care-event/v1 contract")
    bodies.select("body").write.mode("overwrite").text(f"{out_dir}/events")
    return events.drop("source")


def export_care_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_events_job(read_table(spark, tables_dir, "care_logs"), run_dir(spark, "export_care_events"))


def validate_care_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.validate_care_events(read_table(spark, tables_dir, "care_events"))


def merge_event_days(daily: DataFrame, subjects: DataFrame, ledger: DataFrame) -> DataFrame:
    """The ledger with daily Bowel and Movi values put in.

    A day matching exactly one ledger row of the patient updates it, and a value not recorded leaves the
    ledger's; a day without a row adds one, with an ID from subject and date; a day matching several rows
    writes nothing.
    """
    subj = subjects.select("subject_id", "patient_id")
    d = daily.join(subj, "patient_id").where(F.col("local_date").isNotNull())
    led = with_log_date(ledger)
    counts = led.where(F.col("log_date").isNotNull()).groupBy("subject_id", "log_date").agg(
        F.count_distinct("row_id").alias("_rows"), F.min("row_id").alias("_row_id"))
    m = d.join(counts, (d.subject_id == counts.subject_id) & (d.local_date == counts.log_date), "left") \
        .select(d["*"], "_rows", "_row_id")
    upd = m.where(F.col("_rows") == 1).select(F.col("_row_id").alias("row_id"), F.col("Bowel").alias("_Bowel"), F.col("Movi").alias("_Movi"))

    def text(c: str):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    updated = ledger.join(upd, "row_id", "left").select(
        *[F.coalesce(F.col(f"_{c}").cast("string"), F.col(c)).alias(c) if c in ("Bowel", "Movi")
          else F.col(c) for c in ledger.columns])
    new_rows = m.where(F.col("_rows").isNull()).select(
        "subject_id", F.abs(F.xxhash64("subject_id", "local_date")).alias("row_id"),
        *[(F.col("local_date").cast("string") if c == "Date" else
           text(c) if c in ("Bowel", "Movi") else F.lit("")).alias(c) for c in LEDGER_COLUMNS])
    return updated.unionByName(new_rows)


def import_events_job(events: DataFrame, subjects: DataFrame, ledger: DataFrame, out_dir: str) -> DataFrame:
    """Roll accepted events up to daily values, quarantine rejected ones, upsert Bowel/Movi into the ledger."""
    C.validate_care_events(events).join(events, "event_row_id") \
        .write.mode("overwrite").parquet(f"{out_dir}/rejected")
    daily = C.import_care_events(events, materialize(C.accepted_events(events)))
    daily.write.mode("overwrite").parquet(f"{out_dir}/daily")
    daily = events.sparkSession.read.parquet(f"{out_dir}/daily")
    merge_event_days(daily, subjects, ledger).write.mode("overwrite").parquet(f"{out_dir}/ledger")
    return daily


def import_care_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return import_events_job(read_table(spark, tables_dir, "care_events"), read_table(spark, tables_dir, "care_subjects"),
                             read_table(spark, tables_dir, "ledger_rows"), run_dir(spark, "import_care_events"))


def _accepted(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Raw events and the accepted ones, validated and parsed once (materialized)."""
    events = read_table(spark, tables_dir, "care_events")
    return events, materialize(C.accepted_events(events))


def apply_corrections_and_consent(spark: SparkSession, tables_dir: str, use: str = "research_aggregate") -> DataFrame:
    events, accepted = _accepted(spark, tables_dir)
    return C.apply_corrections_and_consent(events, use, accepted)


def daily_care_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, accepted = _accepted(spark, tables_dir)
    return C.daily_care_event_counts(events, accepted)


def validate_caregiver_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.validate_caregiver_observations(read_table(spark, tables_dir, "care_records"))


def review_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.review_sample(read_table(spark, tables_dir, "care_records"))


def withdrawal_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.withdrawal_impact(read_table(spark, tables_dir, "care_logs"), read_table(spark, tables_dir, "care_subjects"))


def first_enrolled_patient(subjects: DataFrame) -> list[str]:
    """The patient of the lowest subject_id: the default withdrawal request of the registered jobs."""
    row = subjects.orderBy("subject_id").select("patient_id").first()
    return [row["patient_id"]] if row else []


def drop_pseudonyms(spark: SparkSession, tables_dir: str, patient_ids: list[str] | None = None) -> DataFrame:
    subjects = read_table(spark, tables_dir, "care_subjects")
    ids = patient_ids if patient_ids is not None else first_enrolled_patient(subjects)
    return E.drop_pseudonyms(subjects, ids)[0]


def verify_erasure(spark: SparkSession, tables_dir: str, patient_ids: list[str] | None = None) -> DataFrame:
    logs = read_table(spark, tables_dir, "care_logs")
    ids = patient_ids if patient_ids is not None else first_enrolled_patient(read_table(spark, tables_dir, "care_subjects"))
    allowed = E.withdrawal_allowed(logs, ids, enable=True, allow_nonsynthetic=True)
    return E.verify_erasure(E.withdraw_logs(logs, allowed), ids)


def withdrawal_job(logs: DataFrame, subjects: DataFrame, subject: str, out_dir: str, enable: bool = False,
                   allow_nonsynthetic: bool = False) -> DataFrame:
    """Withdraw one patient: gate check first, then rewrite logs, drop the pseudonym, prove erasure, audit.

    A refused request changes nothing and returns the logs as they are.
    """
    allowed = E.withdrawal_allowed(logs, [subject], enable, allow_nonsynthetic)
    permitted = allowed.where("allowed").limit(1).count() > 0
    impact = E.withdrawal_impact(logs, subjects.where(F.col("patient_id") == subject))
    if not permitted:
        out = logs.withColumn("withdrawn", F.lit(False))
    else:
        out = E.withdraw_logs(logs, allowed)
        out.write.mode("overwrite").parquet(f"{out_dir}/care_logs")
        out = logs.sparkSession.read.parquet(f"{out_dir}/care_logs")
        remaining, report = E.drop_pseudonyms(subjects, [subject])
        remaining.write.mode("overwrite").parquet(f"{out_dir}/pseudonyms")
        report.write.mode("overwrite").parquet(f"{out_dir}/pseudonym_report")
        if not E.verify_erasure(out, [subject]).isEmpty():
            raise RuntimeError("withdrawn patient still has exported events")
    impact.withColumn("performed", F.lit(permitted)).write.mode("append").parquet(f"{out_dir}/audit")
    return out.select("log_id", F.col("patientId").alias("patient_id"), "withdrawn",
                      F.greatest(F.size("days"), F.lit(0)).alias("n_days"))


def consent_withdrawal(spark: SparkSession, tables_dir: str, subject: str | None = None,
                       enable: bool = True, allow_nonsynthetic: bool = False) -> DataFrame:
    subjects = read_table(spark, tables_dir, "care_subjects")
    target = subject if subject is not None else (first_enrolled_patient(subjects) or [""])[0]
    return withdrawal_job(read_table(spark, tables_dir, "care_logs"), subjects, target,
                          run_dir(spark, "consent_withdrawal"), enable, allow_nonsynthetic)


def research_release_job(events: DataFrame, subjects: DataFrame, out_dir: str) -> DataFrame:
    """Write the release table, then a log of how many events it holds and how many were left out; return the release.

    Nothing that is written, intermediates included, holds an identity, free text or a time of day.
    """
    cells = materialize(C.research_cells(events, subjects))
    released = F.col("pseudonym").isNotNull()
    cells.where(released).write.mode("overwrite").parquet(f"{out_dir}/release")
    total = lambda kind: F.coalesce(F.sum(F.when(kind, F.col("n_events"))), F.lit(0))
    cells.agg(total(released).alias("released"), total(~released).alias("left_out")).write.mode("overwrite").parquet(f"{out_dir}/log")
    return events.sparkSession.read.parquet(f"{out_dir}/release")


def export_research_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    return research_release_job(read_table(spark, tables_dir, "care_events"), read_table(spark, tables_dir, "care_subjects"),
                                run_dir(spark, "export_research_release"))


def erase_subject_job(spark: SparkSession, tables_dir: str, subject_id: int | None, out_dir: str) -> DataFrame:
    """Write every table without one person's rows to ``out_dir/tables``, and report what was removed and kept.

    Without ``subject_id`` the lowest one is taken. Tables that this session wrote between two steps may hold the
    person's rows, so all of them are deleted too; read the results of earlier jobs first. The report is written last, so an
    erasure without one isn't complete. The new tables can be erased from again.
    """
    subjects = spark.read.parquet(table_path(tables_dir, "care_subjects"))
    chosen = F.col("subject_id") == subject_id if subject_id is not None else F.col("subject_id").isNotNull()
    row = subjects.where(chosen).orderBy("subject_id").select("subject_id", "patient_id").first()
    subject, patient = tuple(row) if row else (subject_id, None)
    counts = []
    for name, belongs in E.ownership(subject, patient).items():
        table = spark.read.parquet(table_path(tables_dir, name))
        table.where(~F.coalesce(belongs, F.lit(False))).write.mode("overwrite").parquet(table_path(f"{out_dir}/tables", name))
        kept = spark.read.schema(table.schema).parquet(table_path(f"{out_dir}/tables", name)).count()
        counts.append((name, table.count() - kept, kept))
    drop_intermediates(spark)
    report = spark.createDataFrame(counts, "table_name string, removed bigint, kept bigint").coalesce(1)
    report.withColumn("subject_id", F.lit(subject).cast("bigint")).write.mode("overwrite").parquet(f"{out_dir}/completed")
    return spark.read.parquet(f"{out_dir}/completed").drop("subject_id")


def erase_subject_data(spark: SparkSession, tables_dir: str, subject_id: int | None = None) -> DataFrame:
    return erase_subject_job(spark, tables_dir, subject_id, run_dir(spark, "erase_subject_data"))


# Reference SQL (DuckDB dialect) over the raw tables, used to test the Spark jobs.
WITHDRAWAL_IMPACT_SQL = r"""
WITH per_log AS (
  SELECT patientId AS patient_id, len(days) AS d,
         list_sum([coalesce(len(x.bowelMovements), 0) + coalesce(len(x.movicol), 0) FOR x IN days]) AS i
  FROM care_logs),
agg AS (SELECT patient_id, sum(d) AS days, sum(coalesce(i, 0)) AS items FROM per_log GROUP BY patient_id)
SELECT s.patient_id, a.patient_id IS NOT NULL AS matched, coalesce(a.days, 0)::BIGINT AS days,
       coalesce(a.items, 0)::BIGINT AS items
FROM (SELECT DISTINCT patient_id FROM care_subjects) s LEFT JOIN agg a USING (patient_id)
"""

REVIEW_SAMPLE_SQL = r"""
WITH r AS (SELECT record_path, split_part(record_path, '/', 2) AS patient_id, sha256(record_path) AS h
           FROM care_records),
k AS (SELECT patient_id, least(greatest(ceil(0.1 * count(*)), 1), 20) AS k FROM r GROUP BY patient_id),
ranked AS (SELECT r.*, row_number() OVER (PARTITION BY r.patient_id ORDER BY h) AS rank FROM r)
SELECT record_path, ranked.patient_id, rank::INT AS rank FROM ranked JOIN k USING (patient_id) WHERE rank <= k.k
"""

DROP_PSEUDONYMS_SQL = r"""
SELECT patient_id, pseudonym FROM care_subjects
WHERE pseudonym IS NOT NULL
  AND patient_id NOT IN (SELECT patient_id FROM care_subjects ORDER BY subject_id LIMIT 1)
"""
