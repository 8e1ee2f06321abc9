"""The monthly invoice run: what customers owe for the plans they held."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telmart.functions.columns import as_date_literal, date_to_key, key_to_date, to_money
from telmart.operators.joins import sized_broadcast


def invoice_run(fact_subscription: DataFrame, dim_product: DataFrame, fact_billing: DataFrame,
                month: _dt.date, due: _dt.date) -> DataFrame:
    """One open invoice per customer for the plans held in ``month``, charged by the day.

    The days of a contract are bits of a number, so contracts for one plan that overlap charge a day once,
    however many there are.  An invoice's number follows from the customer's: it counts on from the
    last one in ``fact_billing``.  So load a month's invoices before the next month is run.
    """
    first, last = F.trunc(as_date_literal(month), "month"), F.last_day(as_date_literal(month))
    since = F.greatest(key_to_date("start_date_id"), first)
    until = F.least(F.coalesce(key_to_date("end_date_id"), last), last)
    ended_early = key_to_date("end_date_id") < key_to_date("start_date_id")
    # One bit for each day from since to until.
    days = F.call_function("shiftleft", F.call_function("shiftleft", F.lit(1).cast("long"), F.datediff(until, since) + 1) - 1, F.datediff(since, first))
    held = (fact_subscription.filter((since <= until) & ~F.coalesce(ended_early, F.lit(False)))
            .groupBy("customer_id", "product_id").agg(F.bit_count(F.bit_or(days)).alias("days")))
    fees = sized_broadcast(dim_product.select("product_id", to_money("monthly_fee").alias("fee")))
    charge = F.round(F.col("fee") * F.col("days") / F.dayofmonth(last), 2)
    totals = held.join(fees, "product_id").groupBy("customer_id").agg(F.sum(charge).cast("double").alias("total_amount"))
    used = fact_billing.agg(F.max("invoice_id")).first()[0] or 0
    lowest = fact_subscription.agg(F.min("customer_id")).first()[0] or 0
    return totals.select(
        (F.col("customer_id") - lowest + used + 1).alias("invoice_id"), "customer_id",
        date_to_key(as_date_literal(due)).alias("due_date_id"), F.lit(None).cast("int").alias("payment_date_id"),
        "total_amount", F.lit(0.0).alias("paid_amount"), F.lit("Open").alias("invoice_status"))
