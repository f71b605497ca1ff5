"""Care-event import as a stream: each batch refreshes the days that its events belong to.

Accepted events are kept by month, so a batch reads back only the months it touches. Every output lies under the
number of its batch, which a replayed batch replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinlog.operators import care_events as C
from kinlog.plans.care_events import merge_event_days
from kinlog.session import materialize, read_if_there, run_dir
from kinlog.sources import read_table
from kinlog.streaming.files import stream_table

_KEPT = ["event_id", "digest", "patient_id", "local_date", "event_type", "missingness", "dose_sachets"]
_DAY = ["patient_id", "local_date"]


def _write(df: DataFrame, path: str, batch_id: int, *by: str) -> None:
    df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(*by, "batch_id").parquet(path)


def run_event_stream(spark: SparkSession, tables_dir: str, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream received care events into daily Bowel and Movi values and the ledger; return all days.

    A day is counted from all its events so far, each distinct body once, so it doesn't matter how events fall into
    batches. Rejected events go to ``out_dir/rejected`` with their violations.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        _write(C.validate_care_events(batch).join(batch, "event_row_id"), f"{out_dir}/rejected", batch_id)
        new = C.accepted_events(batch).withColumn("digest", F.sha2("body", 256)).select(*_KEPT)
        new = materialize(new.withColumn("month", F.substring("local_date", 1, 7)))
        _write(new, f"{out_dir}/accepted", batch_id, "month")
        months = [r.month for r in new.select("month").distinct().collect()]  # a handful: the calendar bounds them
        stored = read_if_there(spark, f"{out_dir}/accepted", f"{new.schema.toDDL()}, batch_id bigint")
        if stored is None:  # nothing was accepted yet
            return
        touched = stored.where(F.col("month").isin(months) & (F.col("batch_id") <= batch_id)) \
            .join(new.select(*_DAY).distinct(), _DAY, "left_semi").dropDuplicates(["event_id", "digest"])
        _write(C.import_care_events(batch, touched), f"{out_dir}/days", batch_id)

    stream_table(spark, tables_dir, "care_events", files_per_batch).writeStream.foreachBatch(each) \
        .option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    days = read_if_there(spark, f"{out_dir}/days", "patient_id string, local_date date, Bowel bigint, Movi bigint, batch_id bigint")
    if days is None:
        return spark.createDataFrame([], "patient_id string, local_date date, Bowel bigint, Movi bigint")
    latest = days.groupBy(*_DAY).agg(F.max_by(F.struct("Bowel", "Movi"), "batch_id").alias("v")).select(*_DAY, "v.*")
    merge_event_days(latest, read_table(spark, tables_dir, "care_subjects"), read_table(spark, tables_dir, "ledger_rows")) \
        .write.mode("overwrite").parquet(f"{out_dir}/ledger")
    return latest


def stream_import_care_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_event_stream(spark, tables_dir, run_dir(spark, "stream_import_care_events"))
