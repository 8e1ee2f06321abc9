"""Enriched facts: staged facts looked up against their dimensions.

Every lookup is a left equi-join, so no fact row is ever lost; a NULL or
unknown key yields NULL attributes.  Catalog lookups (plans, campaigns) are
broadcast after a size check; customer lookups are left to AQE.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telmart.functions.calendar import CALENDAR_START
from telmart.functions.columns import (as_date_literal, key_to_date, round_to_int,
                                       days_between)
from telmart.operators.joins import lookup, sized_broadcast


def int_billing(stg_billing: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Invoices with decoded dates plus the customer's payment method and score."""
    joined = lookup(stg_billing, stg_customers, "customer_id", "customer_id",
                    {"payment_method": "payment_method", "credit_score": "credit_score"})
    return joined.select(
        "invoice_id", "customer_id",
        key_to_date("due_date_id").alias("due_date_id"),
        key_to_date("payment_date_id").alias("payment_date_id"),
        "invoice_status", "total_amount", "paid_amount", "payment_method", "credit_score",
    )


def int_movements(stg_movements: DataFrame, stg_customers: DataFrame,
                  stg_products: DataFrame, stg_campaigns: DataFrame) -> DataFrame:
    """Plan changes with customer location and channel, both plans and the campaign.

    The plan catalog is looked up twice (previous and new plan) and the
    campaign by the credited id, without any date check.
    """
    m = lookup(stg_movements, stg_customers, "customer_id", "customer_id",
               {"acquisition_channel": "acquisition_channel", "city": "city", "state": "state"})
    m = lookup(m, stg_products, "previous_product_id", "product_id",
               {"product_name": "previous_product_name",
                "product_category": "previous_product_category"}, broadcast_checked=True)
    m = lookup(m, stg_products, "new_product_id", "product_id",
               {"product_name": "new_product_name",
                "product_category": "new_product_category"}, broadcast_checked=True)
    m = lookup(m, stg_campaigns, "conversion_campaign_id", "campaign_id",
               {"campaign_name": "campaign_name"}, broadcast_checked=True)
    return m.select(
        "movement_id", "customer_id", key_to_date("date_id").alias("date_id"),
        "previous_product_id", "new_product_id", "conversion_campaign_id", "movement_type",
        "previous_value", "new_value", "applied_discount",
        "acquisition_channel", "city", "state",
        "previous_product_name", "previous_product_category",
        "new_product_name", "new_product_category", "campaign_name",
    )


def int_usage(stg_usage: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Usage records with the plan's name and category and whole gigabytes."""
    u = lookup(stg_usage, stg_products, "product_id", "product_id",
               {"product_name": "product_name", "product_category": "product_category"},
               broadcast_checked=True)
    return u.select(
        "usage_id", "customer_id", "product_id",
        key_to_date("date_ref_id").alias("date_ref_id"),
        round_to_int("data_usage_gb").alias("data_usage_gb"),
        "voice_minutes", "sms_count", "product_name", "product_category",
    )


def int_campaign_dispatches(stg_dispatches: DataFrame, stg_campaigns: DataFrame,
                            stg_customers: DataFrame) -> DataFrame:
    """Campaign messages with the campaign's name and channel and the recipient's name."""
    d = lookup(stg_dispatches, stg_campaigns, "campaign_id", "campaign_id",
               {"campaign_name": "campaign_name", "dispatch_channel": "dispatch_channel"},
               broadcast_checked=True)
    d = lookup(d, stg_customers, "customer_id", "customer_id", {"customer_name": "customer_name"})
    return d.select(
        "dispatch_id", "customer_id", "campaign_id", key_to_date("date_id").alias("date_id"),
        "has_clicked_link", "campaign_name", "dispatch_channel", "customer_name",
    )


def int_support_tickets(stg_tickets: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Support tickets with the customer's name."""
    t = lookup(stg_tickets, stg_customers, "customer_id", "customer_id",
               {"customer_name": "customer_name"})
    return t.select(
        "ticket_id", "customer_id", key_to_date("open_date_id").alias("open_date_id"),
        "support_channel", "contact_reason", "ticket_status", "customer_name",
    )


def in_calendar(d, as_of: _dt.date | str, start: _dt.date = CALENDAR_START):
    """True when a date is a day of the generated calendar ``[start, as_of)``.

    The calendar holds every day of that range, so membership is a range test;
    no join against the calendar table is needed.
    """
    return (d >= F.lit(start)) & (d < as_date_literal(as_of))


def with_days_to_pay(int_billing_df: DataFrame, as_of: _dt.date | str,
                     calendar_start: _dt.date = CALENDAR_START) -> DataFrame:
    """Append ``days_to_pay`` = payment minus due date, in days.

    It is only counted when both dates are calendar days; otherwise, or when
    either date is missing, it is NULL.  Negative means paid early.
    """
    due, paid = F.col("due_date_id"), F.col("payment_date_id")
    known = in_calendar(due, as_of, calendar_start) & in_calendar(paid, as_of, calendar_start)
    return int_billing_df.withColumn(
        "days_to_pay", F.when(known, days_between(paid, due)).cast("int"))


def lookup_plan_fees(fact_movement: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Reset previous_value and new_value to each plan's current monthly fee.

    A NULL plan id gives 0; an id missing from the catalog gives NULL.
    """
    fees = sized_broadcast(dim_product.select("product_id", "monthly_fee"))
    prev = fees.select(F.col("product_id").alias("__prev_id"), F.col("monthly_fee").alias("__prev_fee"))
    new = fees.select(F.col("product_id").alias("__new_id"), F.col("monthly_fee").alias("__new_fee"))
    m = (fact_movement
         .join(prev, fact_movement["previous_product_id"] == prev["__prev_id"], "left")
         .join(new, fact_movement["new_product_id"] == new["__new_id"], "left"))
    cols = []
    for name in fact_movement.columns:
        if name == "previous_value":
            cols.append(F.when(F.col("previous_product_id").isNull(), F.lit(0.0))
                        .otherwise(F.col("__prev_fee")).cast("double").alias(name))
        elif name == "new_value":
            cols.append(F.when(F.col("new_product_id").isNull(), F.lit(0.0))
                        .otherwise(F.col("__new_fee")).cast("double").alias(name))
        else:
            cols.append(F.col(name))
    return m.select(cols)


def attribute_campaign(fact_movement: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Keep a credited campaign only if the change happened while it ran.

    The movement date (decoded ``date_id``) must lie between the campaign's
    start and end dates, both included; otherwise the id becomes NULL.
    """
    runs = sized_broadcast(dim_campaign.select(
        F.col("campaign_id").alias("__cid"), F.col("start_date").alias("__start"),
        F.col("end_date").alias("__end")))
    day = key_to_date(fact_movement["date_id"])
    cond = ((fact_movement["conversion_campaign_id"] == runs["__cid"])
            & (day >= runs["__start"]) & (day <= runs["__end"]))
    m = fact_movement.join(runs, cond, "left")
    cols = [F.when(F.col("__cid").isNotNull(), F.col(name)).alias(name)
            if name == "conversion_campaign_id" else F.col(name)
            for name in fact_movement.columns]
    return m.select(cols)
