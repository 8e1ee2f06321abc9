"""The stored history of customer master data, kept up to date load by load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telmart.functions.columns import key_to_date
from telmart.operators.history import VALUES, last_change_per_day, periods, with_periods
from telmart.plans.tables import read_current, write_next


def merge_customer_changes(spark: SparkSession, table_root: str, changes: DataFrame) -> DataFrame:
    """Merge one load of the change feed into the history at ``table_root``; return all validity periods.

    Loads may come in any order and may repeat changes.  Only customers of the load are worked out
    anew, from their stored changes and the new ones; a load that adds nothing writes nothing.
    """
    columns = ("customer_id", "valid_from", "change_id", *VALUES)
    new = last_change_per_day(changes.withColumn("valid_from", key_to_date("change_date_id")).select(*columns))
    stored = read_current(spark, table_root)
    if stored is not None:
        known = stored.select(F.col("customer_id").alias("_c"), F.col("valid_from").alias("_d"), F.col("change_id").alias("_id"))
        new = new.join(known, F.col("customer_id").eqNullSafe(F.col("_c")) & (F.col("valid_from") == F.col("_d"))
                       & (F.col("_id") >= F.col("change_id")), "left_anti")
        if new.isEmpty():
            return periods(stored)
        touched = new.select(F.col("customer_id").alias("_c")).distinct()
        of_load = F.col("customer_id").eqNullSafe(F.col("_c"))
        earlier = stored.join(touched, of_load, "left_semi").select(*columns)
        merged = with_periods(last_change_per_day(earlier.union(new.select(*columns))))
        merged = stored.join(touched, of_load, "left_anti").unionByName(merged)
    else:
        merged = with_periods(new)
    return periods(write_next(merged, table_root))
