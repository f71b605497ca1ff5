"""The daily panel over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinlog.operators import care_events as C
from kinlog.operators import panel as P
from kinlog.operators import telemetry as T
from kinlog.session import materialize
from kinlog.sources import read_table


def _event_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = read_table(spark, tables_dir, "care_events")
    return C.import_care_events(events, materialize(C.accepted_events(events)))


def build_daily_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger, indoor temperature, weather and care events side by side, per person and day."""
    table = lambda name: read_table(spark, tables_dir, name)
    events = _event_days(spark, tables_dir)
    indoor = T.daily_telemetry(T.read_telemetry_history(table("telemetry_history")))
    return P.daily_panel(table("care_subjects"), table("ledger_rows"), indoor, events, table("weather_responses"))


def reconcile_ledger_with_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the paper ledger and the exchanged care events disagree, and where only one of them has a value."""
    return P.compare_ledger_with_events(read_table(spark, tables_dir, "care_subjects"), read_table(spark, tables_dir, "ledger_rows"),
                                        _event_days(spark, tables_dir))
