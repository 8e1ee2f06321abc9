"""Staging models: rename and type the raw tables, keeping every row.

Each function is a pure projection: no filter, no deduplication, no join, so
Catalyst folds it into whatever reads it and prunes the columns nobody uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telmart.functions.columns import key_to_text, to_money


def stg_customers(dim_customer: DataFrame) -> DataFrame:
    """Customers with identity columns renamed; values copied unchanged."""
    c = dim_customer
    return c.select(
        c.customer_id.cast("bigint").alias("customer_id"),
        c.ssn.alias("customer_ssn"),
        c.name.alias("customer_name"),
        "marital_status", "income_bracket", "payment_method", "acquisition_channel",
        c.credit_score.cast("int").alias("credit_score"),
        "city", "state",
        c.birth_date.cast("date").alias("birth_date"),
        c.signup_date.cast("date").alias("signup_date"),
        c.cancellation_date.cast("date").alias("cancellation_date"),
    )


def stg_products(dim_product: DataFrame) -> DataFrame:
    """Plan catalog with the monthly fee as an exact money amount."""
    p = dim_product
    return p.select("product_id", "product_name", p.category.alias("product_category"),
                    to_money("monthly_fee").alias("monthly_fee"))


def stg_campaigns(dim_campaign: DataFrame) -> DataFrame:
    """Campaign catalog; both dates are inclusive ends of the run."""
    c = dim_campaign
    return c.select("campaign_id", "campaign_name", "dispatch_channel",
                    c.start_date.cast("date").alias("start_date"),
                    c.end_date.cast("date").alias("end_date"))


def stg_billing(fact_billing: DataFrame) -> DataFrame:
    """Invoices: date keys as text, amounts as ``decimal(10,2)``."""
    return fact_billing.select(
        "invoice_id", "customer_id",
        key_to_text("due_date_id").alias("due_date_id"),
        key_to_text("payment_date_id").alias("payment_date_id"),
        "invoice_status",
        to_money("total_amount").alias("total_amount"),
        to_money("paid_amount").alias("paid_amount"),
    )


def stg_movements(fact_movement: DataFrame) -> DataFrame:
    """Plan changes: date key as text, values as ``decimal(10,2)``."""
    return fact_movement.select(
        "movement_id", "customer_id", "previous_product_id", "new_product_id",
        "conversion_campaign_id",
        key_to_text("date_id").alias("date_id"),
        "movement_type",
        to_money("previous_value").alias("previous_value"),
        to_money("new_value").alias("new_value"),
        to_money("applied_discount").alias("applied_discount"),
    )


def stg_usage(fact_usage: DataFrame) -> DataFrame:
    """Monthly usage records with typed measures."""
    return fact_usage.select(
        "usage_id", "customer_id", "product_id",
        key_to_text("date_ref_id").alias("date_ref_id"),
        to_money("data_usage_gb").alias("data_usage_gb"),
        F.col("voice_minutes").cast("int").alias("voice_minutes"),
        F.col("sms_count").cast("int").alias("sms_count"),
    )


def stg_campaign_dispatches(fact_campaign_dispatch: DataFrame) -> DataFrame:
    """Campaign messages sent, with the click flag renamed."""
    return fact_campaign_dispatch.select(
        "dispatch_id", "customer_id", "campaign_id",
        key_to_text("date_id").alias("date_id"),
        F.col("clicked_link").cast("boolean").alias("has_clicked_link"),
    )


def stg_support_tickets(fact_support_tickets: DataFrame) -> DataFrame:
    """Support tickets with the open date key as text; text copied unchanged."""
    return fact_support_tickets.select(
        "ticket_id", "customer_id",
        key_to_text("open_date_id").alias("open_date_id"),
        "support_channel", "contact_reason", "ticket_status",
    )
