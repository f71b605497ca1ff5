"""Streams against their batch jobs on the smallest tables, including a restart from the checkpoint."""

import os
import tempfile

from pyspark.sql import functions as F

from kinlog.plans import care_events as PC
from kinlog.sources import read_table
from kinlog.streaming import care_events as SC


def _split(spark, source, target, name, order, parts):
    """Store a table as a folder of files, in the order of a column; returns what the last file will hold."""
    table = read_table(spark, source, name)
    edges = [None, *table.selectExpr(f"percentile_approx(unix_micros({order}), array({','.join(str(i / parts) for i in range(1, parts))})) e").first().e, None]
    slices = []
    for low, high in zip(edges, edges[1:]):
        at = F.unix_micros(order)
        slices.append(table.where((at > low if low else F.lit(True)) & (at <= high if high else F.lit(True))))
    for part in slices[:-1]:
        part.coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")
    return slices[-1]


def _link(source, target, *names):
    for name in names:
        os.symlink(f"{source}/{name}.parquet", f"{target}/{name}.parquet")


def test_event_stream_in_several_batches_equals_batch(spark, tiny):
    tables, out = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    _link(tiny, tables, "care_subjects", "ledger_rows")
    late = _split(spark, tiny, tables, "care_events", "received_at", 3)
    SC.run_event_stream(spark, tables, out, files_per_batch=1)
    late.coalesce(1).write.mode("append").parquet(f"{tables}/care_events.parquet")
    days = SC.run_event_stream(spark, tables, out, files_per_batch=1)
    batch_out = tempfile.mkdtemp(prefix="run-")
    batch = PC.import_events_job(*(read_table(spark, tiny, t) for t in ("care_events", "care_subjects", "ledger_rows")), batch_out)
    assert sorted(map(str, days.collect())) == sorted(map(str, batch.collect()))
    for name, columns in (("ledger", ["row_id", "Date", "Bowel", "Movi"]), ("rejected", ["event_row_id", "rule"])):
        one, other = (spark.read.parquet(f"{o}/{name}").select(*columns) for o in (out, batch_out))
        assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()
