"""Retry suppression of sensor deliveries with state by key.

Seen event IDs are kept in the state store of the stream, so they have no time bound: a retry that is stored days
later is still caught. Minutes of kept rows are a table by month, of which a batch reads only the months that it holds.
Both start from the stored history, which is streamed too, so each of its lines is read once.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kinlog.functions.dates import minute_of
from kinlog.session import read_if_there

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_MINUTES = "subject_id bigint, local_ts timestamp_ntz, month string, batch_id bigint"
# What a row of a batch is, in the order in which rows of one event ID or minute are held against each other.
_NEW_ID, _LINE, _DELIVERY = range(3)


@contextmanager
def keyed_state(spark: SparkSession):
    """Let streams that start inside keep their state in RocksDB, so that it may outgrow the executors' memory."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


def with_new_ids(samples: DataFrame, typed_history: DataFrame) -> DataFrame:
    """A stream of finite samples and history lines, with one more row for each event ID that no earlier batch had."""
    samples = samples.where(F.col("temperature").isNotNull()).select(
        "subject_id", "event_id", "local_ts", "temperature", "stored_at", "payload_id", F.lit(_DELIVERY).alias("kind"))
    lines = typed_history.select("subject_id", "event_id", minute_of(F.col("ts")).alias("local_ts"), F.lit(_LINE).alias("kind"))
    rows = samples.unionByName(lines, allowMissingColumns=True)
    ids = rows.where("event_id != ''").select("subject_id", "event_id").dropDuplicates()
    return rows.unionByName(ids.withColumn("kind", F.lit(_NEW_ID)), allowMissingColumns=True)


def mark_repeats(batch: DataFrame, batch_id: int, minutes_path: str) -> DataFrame:
    """The deliveries and history lines of a batch of ``with_new_ids``, with ``is_repeat``.

    A delivery with an event ID is new if it is the first to have it. One without is new if no kept row has its minute
    before it; ``minutes_path`` holds those of earlier batches.
    """
    order = ["kind", "stored_at", "payload_id"]
    # Rows without an ID are dealt by minute, as they would else be one large group.
    by_id = Window.partitionBy("subject_id", "event_id", F.when(F.col("event_id") == "", F.col("local_ts"))).orderBy(*order)
    rows = batch.withColumn("is_repeat", (F.col("kind") == _DELIVERY) & (F.col("event_id") != "")
                            & ~F.coalesce(F.lag("kind").over(by_id) == _NEW_ID, F.lit(False)))
    rows = rows.where((F.col("kind") == _DELIVERY) | (F.col("kind") == _LINE) & F.col("local_ts").isNotNull())
    rows = rows.withColumn("month", F.substring(F.col("local_ts").cast("string"), 1, 7))
    earlier = read_if_there(batch.sparkSession, minutes_path, _MINUTES) if batch_id else None
    if earlier is not None:
        months = [r.month for r in batch.where(F.col("kind") == _DELIVERY).select(
            F.substring(F.col("local_ts").cast("string"), 1, 7).alias("month")).distinct().collect()]
        earlier = earlier.where(F.col("month").isin(months) & (F.col("batch_id") < batch_id)).drop("batch_id")
        rows = rows.unionByName(earlier.withColumns({"kind": F.lit(_NEW_ID), "event_id": F.lit(""), "is_repeat": F.lit(False)}),
                                allowMissingColumns=True)
    by_minute = Window.partitionBy("subject_id", "local_ts", "is_repeat").orderBy(*order)
    rows = rows.withColumn("is_first", ~F.col("is_repeat") & (F.row_number().over(by_minute) == 1)).where(F.col("kind") != _NEW_ID)
    return rows.withColumn("is_repeat", F.col("is_repeat") | (F.col("kind") == _DELIVERY) & (F.col("event_id") == "") & ~F.col("is_first"))


def write_minutes(marked: DataFrame, batch_id: int, minutes_path: str) -> None:
    """Store the minutes that this batch was the first to keep a row of."""
    marked.where("is_first").select("subject_id", "local_ts", "month", F.lit(batch_id).cast("bigint").alias("batch_id")) \
        .hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("month", "batch_id").parquet(minutes_path)


def deliveries(marked: DataFrame) -> DataFrame:
    """The deliveries among the rows that ``mark_repeats`` returns."""
    return marked.where(F.col("kind") == _DELIVERY)
