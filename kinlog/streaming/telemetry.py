"""Indoor-temperature streams: retry suppression and per-day ledger refresh.

No batch reads the stored history again: what was seen is keyed state, and days are refreshed from totals of their
parts. Each batch writes under its own number, so a replayed batch replaces its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlog.operators import telemetry as T
from kinlog.session import materialize, run_dir
from kinlog.sources import read_table
from kinlog.streaming.files import stream_table
from kinlog.streaming.retries import deliveries, keyed_state, mark_repeats, with_new_ids, write_minutes

_APPENDED = "payload_id bigint, subject_id bigint, local_ts timestamp_ntz, temperature double, event_id string"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def _run(spark: SparkSession, tables_dir: str, out_dir: str, files_per_batch: int | None, each) -> None:
    """Append new samples to ``out_dir/appended`` batch by batch, then call ``each(samples, batch_id)``."""
    minutes = f"{out_dir}/minutes"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # the state may be asked once only
        marked = mark_repeats(batch, batch_id, minutes).persist()
        samples = deliveries(marked)
        _write_batch(samples.where(~F.col("is_repeat")).select("payload_id", "subject_id", "local_ts", "temperature", "event_id"),
                     f"{out_dir}/appended", batch_id)
        batch.unpersist()
        write_minutes(marked, batch_id, minutes)
        each(samples, batch_id)
        marked.unpersist()

    samples = T.read_sensor_samples(stream_table(spark, tables_dir, "sensor_payloads", files_per_batch))
    history = T.read_telemetry_history(stream_table(spark, tables_dir, "telemetry_history"))
    with keyed_state(spark):
        with_new_ids(samples, history).writeStream.foreachBatch(write).outputMode("append") \
            .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start().awaitTermination()


def run_dedupe_stream(spark: SparkSession, tables_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream stored sensor deliveries, append non-repeats to the history; return the appended deliveries."""
    _run(spark, tables_dir, out_dir, files_per_batch, lambda batch, batch_id: None)
    return spark.read.schema(f"{_APPENDED}, batch_id bigint").parquet(f"{out_dir}/appended").drop("batch_id")


def run_indoor_stream(spark: SparkSession, tables_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream deliveries; append kept samples, refresh each touched day's aggregate and ledger status.

    Each batch adds up the totals of the (subject, day) pairs it touched and records their status under its batch ID.
    The ledger view applies the latest status per day; late deliveries refresh their own poll date and nothing else.
    """
    before = materialize(T.day_totals(T.read_telemetry_history(read_table(spark, tables_dir, "telemetry_history"))))
    ledger = read_table(spark, tables_dir, "ledger_rows")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(~F.col("is_repeat")).select("subject_id", F.col("local_ts").alias("ts"), "temperature", F.lit(True).alias("valid"))
        _write_batch(T.day_totals(new), f"{out_dir}/day_totals", batch_id)
        added = spark.read.schema(f"{before.schema.toDDL()}, batch_id bigint").parquet(f"{out_dir}/day_totals")
        totals = before.unionByName(added.where(F.col("batch_id") <= batch_id).drop("batch_id"))
        touched = T.poll_days(batch.withColumn("local_date", F.col("local_ts").cast("date")))
        daily = T.daily_values(totals.join(touched.withColumnRenamed("target_date", "local_date"), ["subject_id", "local_date"], "left_semi"))
        status = T.sync_daily_status(touched, daily, ledger)
        values = T.switchbot_values(daily).withColumnRenamed("local_date", "target_date")
        _write_batch(status.join(values, ["subject_id", "target_date"], "left").select(
            "subject_id", "target_date", "status", "row_id", F.col("n").alias("sample_count"),
            *[F.when(F.col("status") == "updated", F.col(c)).alias(c)
              for c in ("Switchbot_Summary", "Switchbot_Avg", "Switchbot_Min", "Switchbot_Max")]), f"{out_dir}/day_status", batch_id)

    _run(spark, tables_dir, out_dir, files_per_batch, refresh)
    days = spark.read.parquet(f"{out_dir}/day_status")
    latest = days.groupBy("subject_id", "target_date").agg(F.max_by(F.struct(*[c for c in days.columns if c not in (
        "subject_id", "target_date")]), "batch_id").alias("s")).select("subject_id", "target_date", "s.*")
    updates = latest.where(F.col("status") == "updated").select(
        "row_id", "subject_id", "Switchbot_Summary", "Switchbot_Avg", "Switchbot_Min", "Switchbot_Max")
    T.apply_ledger_updates(ledger, updates).write.mode("overwrite").parquet(f"{out_dir}/ledger")
    return latest.select("subject_id", "target_date", "status", "row_id", "sample_count", "Switchbot_Avg")


def stream_dedupe_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_dedupe_stream(spark, tables_dir, run_dir(spark, "stream_dedupe_samples"))


def stream_indoor_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_indoor_stream(spark, tables_dir, run_dir(spark, "stream_indoor_temperature"))
