"""Joins of whole texts with tables of document ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinlog.session import materialize

SENT = 2_000_000  # rows of ids, about 100 MB, that are sent to every task


def join_ids(docs: DataFrame, ids: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``docs`` with ``ids`` by ``doc_id``; ``ids`` may have other columns of numbers.

    The ids are counted first. Up to SENT of them go to every task, so that the texts stay where they are; beyond
    that both sides are shuffled.
    """
    ids = materialize(ids)
    return docs.join(F.broadcast(ids) if ids.count() <= SENT else ids, "doc_id", how)
