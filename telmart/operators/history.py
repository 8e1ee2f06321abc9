"""Validity periods of customer master data, and facts matched to the values of their day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from telmart.functions.columns import as_date_literal, key_to_date

VALUES = ("city", "state", "payment_method", "credit_score")


def _each_customer() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy("valid_from")


def last_change_per_day(changes: DataFrame) -> DataFrame:
    """The change with the greatest change_id of each customer and day; copies of a change count once."""
    last = F.max_by(F.struct("change_id", *VALUES), "change_id")
    return changes.groupBy("customer_id", "valid_from").agg(last.alias("c")).select("customer_id", "valid_from", "c.*")


def with_periods(daily: DataFrame) -> DataFrame:
    """Add to each customer's daily changes whether they start a period (``starts``) and when it ends (``valid_to``).

    A change that alters nothing starts no period.  It is kept all the same: a change that arrives late
    may come to lie before it.
    """
    before = F.lag(F.struct(*VALUES)).over(_each_customer())
    marked = daily.withColumn("starts", before.isNull() | ~before.eqNullSafe(F.struct(*VALUES)))
    next_start = F.min(F.when(F.col("starts"), F.col("valid_from"))).over(_each_customer().rowsBetween(1, Window.unboundedFollowing))
    return marked.withColumn("valid_to", F.when(F.col("starts"), F.date_sub(next_start, 1)))


def periods(stored: DataFrame) -> DataFrame:
    """One row per customer and validity period."""
    return stored.filter("starts").select("customer_id", "valid_from", "valid_to", *VALUES)


def values_on_day(facts: DataFrame, history: DataFrame, day: Column, columns: dict[str, str]) -> DataFrame:
    """Add to each fact the customer's values on its day, NULL where no period holds it.

    ``day`` is a date of the facts; ``columns`` maps values of the history to their new names.
    """
    facts = facts.withColumn("__day", day)
    side = history.select(F.col("customer_id").alias("__cid"), "valid_from", "valid_to",
                          *[F.col(c).alias(f"__{c}") for c in columns])
    held = ((F.col("customer_id") == F.col("__cid")) & (F.col("__day") >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col("__day") <= F.col("valid_to"))))
    return facts.join(side, held, "left").select(
        *[facts[c] for c in facts.columns if c != "__day"], *[F.col(f"__{c}").alias(name) for c, name in columns.items()])


def payment_switch_effect(history: DataFrame, current_invoices: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Share of invoices paid on time before and after customers switch their payment method.

    An invoice counts for the last switch up to its due day and for the first one after it.  Invoices
    are summed up per customer and due day before they meet the switches.
    """
    before = F.lag("payment_method").over(_each_customer())
    switches = history.withColumn("from_method", before).filter(
        (F.col("from_method") != F.col("payment_method")) & (F.col("valid_from") <= as_date_literal(as_of))).select(
        "customer_id", "valid_from", F.struct("from_method", F.col("payment_method").alias("to_method")).alias("switch"))
    following = switches.select("customer_id", F.col("valid_from").alias("start"), F.lead("valid_from").over(_each_customer()).alias("end"),
                                F.col("switch").alias("after"), F.lead("switch").over(_each_customer()).alias("before"))
    leading = switches.groupBy("customer_id").agg(F.min("valid_from").alias("end"), F.min_by("switch", "valid_from").alias("before"))
    spans = following.unionByName(leading, allowMissingColumns=True).withColumnRenamed("customer_id", "__cid")

    due, paid = key_to_date("due_date_id"), key_to_date("payment_date_id")
    on_time = F.coalesce((F.col("invoice_status") == "Paid") & (paid <= due), F.lit(False))
    daily = current_invoices.filter(F.col("customer_id").isNotNull() & (due <= as_date_literal(as_of))).groupBy(
        "customer_id", due.alias("day")).agg(F.count("*").alias("n"), F.count_if(on_time).alias("good"))
    met = daily.join(spans, (F.col("customer_id") == F.col("__cid")) & (F.col("start").isNull() | (F.col("day") >= F.col("start")))
                     & (F.col("end").isNull() | (F.col("day") < F.col("end"))))

    def summed(side: str) -> DataFrame:
        return met.filter(F.col(side).isNotNull()).groupBy(F.col(side).alias("switch")).agg(
            F.sum("n").alias(f"invoices_{side}"), F.sum("good").alias(f"good_{side}"))

    def share(side: str) -> Column:
        return (F.col(f"good_{side}") / F.col(f"invoices_{side}")).alias(f"on_time_{side}")

    def count(side: str) -> Column:
        return F.coalesce(f"invoices_{side}", F.lit(0)).alias(f"invoices_{side}")

    found = switches.groupBy("switch").agg(F.count("*").alias("switches")).join(summed("before"), "switch", "left").join(
        summed("after"), "switch", "left")
    return found.select("switch.from_method", "switch.to_method", "switches", count("before"), share("before"),
                        count("after"), share("after"))
