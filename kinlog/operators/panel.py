"""One analysis table per person and day, from all sources that record days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlog.functions.numbers import finite_number
from kinlog.operators.ingest import latest_weather
from kinlog.operators.ledger import with_log_date

_DAY = ["subject_id", "local_date"]


def daily_panel(subjects: DataFrame, ledger: DataFrame, indoor: DataFrame, event_days: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per known subject and day on which the ledger, the indoor sensor or a care event has something.

    ``indoor`` holds daily temperatures, ``event_days`` daily Bowel and Movi values by patient. Counts are 0 where a
    source has no row; every other value is NULL where it wasn't recorded. Several ledger rows for one day are
    ambiguous, so they are counted but give no values. Weather alone makes no row.
    """
    def only(column: str) -> Column:
        return F.when(F.count(F.lit(1)) == 1, F.first(finite_number(F.col(column))))

    written = with_log_date(ledger).where(F.col("log_date").isNotNull()).groupBy("subject_id", F.col("log_date").alias("local_date")).agg(
        F.count(F.lit(1)).alias("ledger_count"), only("Condition_Num").alias("condition"), only("Bowel").alias("bowel_ledger"))
    measured = indoor.select(*_DAY, F.col("n").alias("indoor_n"), F.col("avg").alias("indoor_avg"))
    people = subjects.select("subject_id", "patient_id", "location_id")
    events = event_days.where(F.col("local_date").isNotNull()).join(people, "patient_id").select(
        *_DAY, F.col("Bowel").alias("bowel_events"), F.col("Movi").alias("movi_events"))
    days = written.join(measured, _DAY, "full_outer").join(events, _DAY, "full_outer").join(people, "subject_id")
    outdoor = latest_weather(weather).select("location_id", F.col("query_date").try_cast("date").alias("local_date"),
                                             finite_number(F.col("w.temp")).alias("outdoor_avg"))
    count = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return days.join(outdoor, ["location_id", "local_date"], "left").select(
        *_DAY, count("ledger_count"), "condition", "bowel_ledger", count("indoor_n"), "indoor_avg", "bowel_events",
        "movi_events", "outdoor_avg")


def compare_ledger_with_events(subjects: DataFrame, ledger: DataFrame, event_days: DataFrame) -> DataFrame:
    """Bowel and Movi of each known subject and day in the paper ledger against those of the exchanged care events.

    Missing is not zero: a 0 on one side alone is one-sided. Days that several ledger rows have are ambiguous and
    get no ledger value. If both sides lack a measure, it has no row. Neither side is corrected.
    """
    measures = ["Bowel", "Movi"]
    rows = with_log_date(ledger).where(F.col("log_date").isNotNull()).groupBy("subject_id", F.col("log_date").alias("local_date")).agg(
        F.count(F.lit(1)).alias("rows"), *[F.first(finite_number(F.col(m))).alias(f"ledger_{m}") for m in measures])
    people = subjects.select("subject_id", "patient_id")
    events = event_days.where(F.col("local_date").isNotNull()).join(people, "patient_id").select(
        *_DAY, *[F.col(m).alias(f"event_{m}") for m in measures])
    days = rows.join(events, _DAY, "full_outer").join(people.select("subject_id"), "subject_id", "left_semi")
    repeated = F.coalesce(F.col("rows") > 1, F.lit(False))
    both = days.select(*_DAY, repeated.alias("repeated"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.when(~repeated, F.col(f"ledger_{m}")).alias("ledger_value"),
                 F.col(f"event_{m}").alias("event_value")) for m in measures])).alias("m")).select(*_DAY, "repeated", "m.*")
    written, sent = F.col("ledger_value"), F.col("event_value")
    status = F.when(F.col("repeated"), "duplicate-ledger-date").when(written.isNull() & sent.isNull(), None) \
        .when(sent.isNull(), "ledger-only").when(written.isNull(), "events-only").when(written == sent, "agree").otherwise("differ")
    return both.withColumn("status", status).where(F.col("status").isNotNull()).drop("repeated")
