"""Upsert of raw invoice rows into the stored current-invoices table.

Within a batch the last-arrived row of an invoice_id wins (a grouped
``max_by`` on arrival order); across batches the incoming version replaces
the stored one (a left anti join keeps the untouched stored rows, and the
batch's winners are appended).  Re-applying the same rows, or applying them
in several batches in arrival order, leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telmart.operators.versions import latest_versions
from telmart.plans.tables import read_current, write_next
from telmart.sources.raw import ARRIVAL


def upsert_latest(current: DataFrame | None, batch_with_arrival: DataFrame, key: str) -> DataFrame:
    """The table after applying one batch: batch winners replace stored rows by ``key``."""
    winners = latest_versions(batch_with_arrival, key, ARRIVAL)
    if current is None:
        return winners
    current = current.select(*winners.columns)
    untouched = current.join(winners.select(key), key, "left_anti")
    return untouched.unionByName(winners)


def merge_into(spark: SparkSession, table_root: str, batch_with_arrival: DataFrame,
               key: str = "invoice_id") -> DataFrame:
    """Merge one batch into the versioned table at ``table_root``; return the new contents."""
    merged = upsert_latest(read_current(spark, table_root), batch_with_arrival, key)
    return write_next(merged, table_root)
