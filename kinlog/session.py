"""Session helpers: a sensible local builder and the shared output folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "kinlog",
                  driver_memory: str = "8g") -> SparkSession:
    """A session tuned for these jobs: AQE on, UTC session zone, UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write tables put them below this folder, so every executor can
    read them back. The setting is read, never invented here.
    """
    jsc = spark.sparkContext._jsc
    opt = jsc.sc().getCheckpointDir()
    if opt.isDefined():
        return opt.get()
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return value
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; a fresh local folder serves.
        value = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/kinlog-runs/{job}/{uuid.uuid4().hex}"


def read_if_there(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """What earlier runs wrote to ``path``, or None before the first; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


_intermediates: list[str] = []  # every table that this process wrote between two steps


def drop_intermediates(spark: SparkSession) -> None:
    """Delete all tables that ``materialize`` wrote in this process. Results that still read them can't be read any more."""
    while _intermediates:
        path = spark._jvm.org.apache.hadoop.fs.Path(_intermediates[-1])
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        _intermediates.pop()


def materialize(df):
    """Cut a shared lineage: write ``df`` as Parquet below the shared folder and read it back (eager).

    Used where one intermediate table feeds several rules, so it is computed
    once, read back column-pruned and split across tasks, and survives
    executor loss without recomputing its whole lineage.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/kinlog-materialized/{uuid.uuid4().hex}"
    _intermediates.append(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
