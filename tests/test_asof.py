"""The as-of lookup and the revenue-by-plan report built on it."""

from __future__ import annotations

from pyspark.sql import functions as F

from telmart import jobs
from telmart.operators.joins import as_of_lookup


def test_as_of_lookup_edge_cases(spark):
    facts = spark.createDataFrame(
        [(1, 20240110), (1, 20240201), (1, 20240301), (2, 20240105), (3, 20240101), (None, 20240101)],
        "cid bigint, day int")
    events = spark.createDataFrame(
        [(1, 20240110, 5, 101),   # same day as the first fact: counts
         (1, 20240110, 4, 102),   # earlier id on the same day: loses
         (1, 20240115, 7, None),  # cancellation: no plan from here on
         (1, 20240220, 9, 203),
         (2, 20240106, 3, 301),   # after the only fact of customer 2
         (None, 20240101, 1, 999)],
        "cid bigint, day int, mid bigint, product bigint")
    got = (as_of_lookup(facts, events, "cid", "day", "mid", ["product"], out="held")
           .select("cid", "day", F.col("held").isNull().alias("no_event"),
                   F.col("held.product").alias("product"))
           .collect())
    assert sorted(map(tuple, got), key=repr) == sorted([
        (1, 20240110, False, 101),
        (1, 20240201, False, None),
        (1, 20240301, False, 203),
        (2, 20240105, True, None),
        (3, 20240101, True, None),
        (None, 20240101, True, None),
    ], key=repr)


def test_revenue_by_plan_month_reconciles_with_billing_summary(spark, odd_dir):
    by_plan = (jobs.revenue_by_plan_month(spark, odd_dir)
               .groupBy("month").agg(F.sum("invoices").alias("invoices"), F.sum("billed").alias("billed"),
                                     F.sum("paid").alias("paid")))
    summary = jobs.monthly_billing_summary(spark, odd_dir).select("month", "invoices", "billed", "paid")
    assert by_plan.exceptAll(summary).count() == 0
    assert summary.exceptAll(by_plan).count() == 0
