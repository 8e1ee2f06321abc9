"""Training data for churn models: what was known of customers at the start of each quarter."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telmart.functions.columns import MONEY_SUM, as_date_literal, key_to_date, to_money
from telmart.operators.history import values_on_day
from telmart.operators.joins import dealt_by_key

KEY = ["customer_id", "snapshot_date"]
FEATURES = ("data_usage_gb", "tickets", "plan_changes", "unpaid_invoices")


def _quarters(first: Column, last: Column) -> Column:
    """First days of the quarters from ``first`` to ``last``, themselves first days of quarters."""
    return F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 3 MONTHS")))


def _seen_from(facts: DataFrame, day: Column) -> DataFrame:
    """Each fact once for every snapshot whose last twelve months hold its day: the next four quarters."""
    following = F.add_months(F.trunc("__day", "quarter"), 3)
    return facts.withColumn("__day", day).withColumn("snapshot_date", F.explode(_quarters(following, F.add_months(following, 9))))


def churn_training_set(dim_customer: DataFrame, history: DataFrame, fact_usage: DataFrame, fact_support_tickets: DataFrame,
                       fact_movement: DataFrame, current_invoices: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """One row per customer and quarter that ended before ``as_of``, while the customer was active at its start.

    Features use only what is dated before the snapshot; ``churned`` tells whether the customer
    cancelled in the quarter.  Facts are summed per customer and quarter before they meet the customers,
    whose quarters are listed only then: each customer's quarters and sums are sorted once, in parts of bounded size.
    """
    last = F.add_months(F.trunc(as_date_literal(as_of), "quarter"), -3)
    signup, start = F.col("signup_date"), F.trunc("signup_date", "quarter")
    first = F.when(start == signup, start).otherwise(F.add_months(start, 3))
    end = F.least(F.coalesce(F.trunc("cancellation_date", "quarter"), last), last)
    customers = dim_customer.select("customer_id", "signup_date", "cancellation_date", first.alias("first"), end.alias("last"))

    def by_quarter(facts: DataFrame, day: str, feature: Column) -> DataFrame:
        return facts.select("customer_id", F.trunc(key_to_date(day), "quarter").alias("snapshot_date"), feature)

    usage = dealt_by_key(fact_usage.select("usage_id", "customer_id", "date_ref_id", "data_usage_gb"), "usage_id")
    usage = usage.groupBy("usage_id").agg(F.first(F.struct("customer_id", "date_ref_id", "data_usage_gb")).alias("u")).select("u.*")
    unpaid = (F.col("paid_amount") < F.col("total_amount")) | (key_to_date("payment_date_id") >= F.col("snapshot_date"))
    invoices = _seen_from(current_invoices.filter("total_amount > 0"), key_to_date("due_date_id")).filter(unpaid)
    facts = [by_quarter(usage, "date_ref_id", to_money("data_usage_gb").alias("data_usage_gb")),
             by_quarter(fact_support_tickets, "open_date_id", F.lit(1).alias("tickets")),
             by_quarter(fact_movement, "date_id", F.lit(1).alias("plan_changes")),
             invoices.select(*KEY, F.lit(1).alias("unpaid_invoices"))]
    facts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts).filter("customer_id is not null")
    # There are about as many sums as snapshots, however many facts they are made of.
    rows = customers.select(F.explode(_quarters(F.col("first"), F.col("last")))).count()
    sums = dealt_by_key(facts, KEY, rows).groupBy(KEY).agg(*[F.sum(name).alias(name) for name in FEATURES])

    # Sums have no signup date, which tells them from the customers' own rows.
    sums = sums.withColumnRenamed("snapshot_date", "first").withColumn("last", F.col("first"))
    met = dealt_by_key(customers.unionByName(sums, allowMissingColumns=True), "customer_id", rows)
    met = met.withColumn("snapshot_date", F.explode(_quarters(F.col("first"), F.col("last"))))
    quarters = Window.partitionBy("customer_id").orderBy(F.unix_date("snapshot_date"))
    # The four quarters before a snapshot began up to 366 days earlier.
    year, same = quarters.rangeBetween(-366, -1), quarters.rangeBetween(0, 0)
    known = met.select(*KEY, "signup_date", "cancellation_date", *[
        F.sum(name).over(same if name == "unpaid_invoices" else year).alias(name) for name in FEATURES]).filter("signup_date is not null")
    known = values_on_day(known, history, F.col("snapshot_date"), {"payment_method": "payment_method", "credit_score": "credit_score"})

    def count(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    return known.select(
        *KEY, F.datediff("snapshot_date", "signup_date").alias("tenure_days"), "payment_method", "credit_score",
        F.coalesce("data_usage_gb", F.lit(0)).cast(MONEY_SUM).alias("data_usage_gb"), count("tickets"), count("plan_changes"), count("unpaid_invoices"),
        F.coalesce(F.trunc("cancellation_date", "quarter") == F.col("snapshot_date"), F.lit(False)).alias("churned"))
