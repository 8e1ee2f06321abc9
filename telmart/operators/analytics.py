"""Analytical reports over the warehouse: usage, billing, campaigns, plan changes, customers, support.

Design rules followed throughout:

* Fact tables are reduced by a grouped aggregate before any join, so joins
  see one row per key, and partial (map-side) aggregation keeps hot keys
  (a corporate account, a dominant campaign) from overloading one task.
* Repeated deliveries of the same record are removed by key before counting.
* Amounts are summed as exact 2-place decimals and reported as
  ``decimal(38,2)``.
* Catalog lookups are broadcast after a size check; customer tables are
  joined by the planner (AQE) since they grow with the data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telmart.functions.columns import (MONEY_SUM, as_date_literal, has_active_window,
                                       key_month, key_to_date, money_sum, normalise_to_domain,
                                       payment_status, score_range, to_money, window_end,
                                       days_past_due, whole_months_until)
from telmart.operators.enrich import in_calendar
from telmart.operators.joins import as_of_lookup, dealt_by_key, sized_broadcast
from telmart.sources.schemas import CONTACT_REASONS, SUPPORT_CHANNELS, TICKET_STATUSES


# ---------------------------------------------------------------- usage

def distinct_usage(fact_usage: DataFrame) -> DataFrame:
    """Usage records with each usage_id once (its copies are identical)."""
    return dealt_by_key(fact_usage, "usage_id").dropDuplicates(["usage_id"])


def monthly_usage_by_customer(fact_usage: DataFrame) -> DataFrame:
    """Data, minutes and messages per customer and month.

    Copies are removed by usage_id, which spreads evenly over the tasks; each
    task then sums its records before the totals meet by customer and month,
    so no task holds all records of a large account.
    """
    u = distinct_usage(fact_usage).select(
        "customer_id", key_month("date_ref_id").alias("month"),
        to_money("data_usage_gb").alias("gb"), "voice_minutes", "sms_count")
    return u.groupBy("customer_id", "month").agg(
        F.count(F.lit(1)).alias("records"),
        money_sum("gb").alias("data_gb"),
        F.sum(F.col("voice_minutes").cast("bigint")).alias("voice_minutes"),
        F.sum(F.col("sms_count").cast("bigint")).alias("sms_count"),
    )


def _with_category(usage: DataFrame, dim_product: DataFrame, how: str = "left") -> DataFrame:
    cats = sized_broadcast(dim_product.select(F.col("product_id").alias("__pid"),
                                              F.col("category").alias("product_category")))
    return usage.join(cats, usage["product_id"] == cats["__pid"], how).drop("__pid")


def usage_by_category_month(fact_usage: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Records, customers and volumes per plan category and month."""
    u = _with_category(distinct_usage(fact_usage), dim_product)
    return (u.withColumn("month", key_month("date_ref_id"))
            .groupBy("month", "product_category").agg(
                F.count(F.lit(1)).alias("records"),
                F.countDistinct("customer_id").alias("customers"),
                money_sum(to_money("data_usage_gb")).alias("data_gb"),
                F.sum(F.col("voice_minutes").cast("bigint")).alias("voice_minutes"),
                F.sum(F.col("sms_count").cast("bigint")).alias("sms_count")))


def top_data_users_per_month(fact_usage: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most data in each month.

    Ranking is by data descending, then customer_id ascending.  Spark's window
    group limit keeps only each task's local top ``k`` per month before the
    shuffle, so a month with many customers never lands whole in one task.
    """
    per_customer = (distinct_usage(fact_usage)
                    .select("customer_id", key_month("date_ref_id").alias("month"),
                            to_money("data_usage_gb").alias("gb"))
                    .groupBy("month", "customer_id").agg(money_sum("gb").alias("data_gb")))
    w = Window.partitionBy("month").orderBy(F.col("data_gb").desc(), F.col("customer_id").asc())
    return (per_customer.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int").alias("rank"), "customer_id", "data_gb"))


def bundle_penetration_by_month(fact_usage: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Customers using one, two or three plan categories in each month."""
    u = _with_category(distinct_usage(fact_usage), dim_product, how="inner")
    per_customer = (u.withColumn("month", key_month("date_ref_id"))
                    .groupBy("month", "customer_id")
                    .agg(F.countDistinct("product_category").cast("int").alias("categories_used")))
    return per_customer.groupBy("month", "categories_used").agg(
        F.count(F.lit(1)).alias("customers"))


def usage_anomalies(fact_usage: DataFrame, min_months: int = 6, threshold: float = 3.0) -> DataFrame:
    """Customer months whose data volume departs strongly from the customer's own history.

    Monthly totals come from :func:`monthly_usage_by_customer`.  For every
    customer with at least ``min_months`` months of usage, each month is compared
    with the mean and the population standard deviation of the customer's
    other months; counted in itself, an extreme month would hide behind the
    deviation it causes.  Both follow from grouped sums (partial on every
    task).  A month is reported when its z-score exceeds ``threshold`` in
    absolute value.  A month that differs from otherwise equal months has a
    deviation of 0 and a z-score of plus or minus infinity.
    """
    monthly = monthly_usage_by_customer(fact_usage).select(
        "customer_id", "month", F.col("data_gb").cast("double").alias("gb"), "data_gb")
    stats = (monthly.groupBy(F.col("customer_id").alias("__cid"))
             .agg(F.count(F.lit(1)).alias("__months"),
                  F.avg("gb").alias("__mean"),
                  F.var_pop("gb").alias("__var"))
             .filter(F.col("__months") >= min_months))
    j = monthly.join(stats, monthly["customer_id"] == stats["__cid"], "inner")
    n, off = F.col("__months"), F.col("gb") - F.col("__mean")
    others = (F.col("__var") - off * off / (n - 1)) * n / (n - 1)
    # Usage has two decimals, so a variance this small is a rounding error.
    j = j.withColumns({"mean_gb": F.col("__mean") - off / (n - 1),
                       "stddev_gb": F.when(others > 1e-8, F.sqrt(others)).otherwise(0.0)})
    away = F.col("gb") - F.col("mean_gb")
    alone = F.when(F.abs(away) > 1e-4, F.signum(away) * float("inf")).otherwise(0.0)
    return (j.withColumn("z_score", F.when(F.col("stddev_gb") > 0, away / F.col("stddev_gb")).otherwise(alone))
            .filter(F.abs(F.col("z_score")) > threshold)
            .select("customer_id", "month", "data_gb", "mean_gb", "stddev_gb", "z_score"))


# ---------------------------------------------------------------- billing

def classify_current(invoices: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Raw invoices with decoded dates, money amounts and payment status."""
    return invoices.select(
        "invoice_id", "customer_id", "invoice_status",
        key_to_date("due_date_id").alias("due"),
        key_to_date("payment_date_id").alias("paid_on"),
        to_money("total_amount").alias("total"),
        to_money("paid_amount").alias("paid"),
    ).withColumn("payment_status", payment_status("invoice_status", "paid_on", "due", as_of))


def monthly_billing_summary(current: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Invoices, billed, paid, outstanding and overdue count per due month."""
    c = classify_current(current, as_of)
    return (c.withColumn("month", F.trunc("due", "month"))
            .groupBy("month").agg(
                F.count(F.lit(1)).alias("invoices"),
                money_sum("total").alias("billed"),
                money_sum("paid").alias("paid"),
                money_sum(F.col("total") - F.col("paid")).alias("outstanding"),
                F.count(F.when(F.col("payment_status") == "Overdue", 1)).alias("overdue_invoices")))


def top_overdue_customers(current: DataFrame, as_of: _dt.date | str, k: int = 100) -> DataFrame:
    """The ``k`` customers owing most on overdue invoices (unknown ids count)."""
    c = classify_current(current, as_of)
    per_customer = (c.filter((F.col("payment_status") == "Overdue") & F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(
                        F.count(F.lit(1)).alias("overdue_invoices"),
                        money_sum(F.col("total") - F.col("paid")).alias("overdue_amount")))
    order = [F.col("overdue_amount").desc(), F.col("customer_id").asc()]
    top = per_customer.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "customer_id", "overdue_invoices", "overdue_amount")



def invoices_by_held_plan(current: DataFrame, fact_movement: DataFrame, rows: int = 0) -> DataFrame:
    """Current invoices per (customer, due month, plan held on the due date).

    An invoice is attributed to the new plan of its customer's latest plan
    change on or before the due date (the later movement_id wins within a
    day).  Invoices of customers with no change yet, of cancelled customers
    and without a customer fall under a NULL plan, so every current invoice
    is counted once.  Columns: customer_id, month, product_id, invoices,
    billed, paid.

    Invoices are reduced to one partial row per (customer, due day) before
    the as-of lookup, and the lookup keeps at most two rows per customer and
    day, so an account holding a large share of invoices stays small.  The
    result stays partitioned by customer, so grouping it by customer and any
    other keys needs no further shuffle.  ``rows`` tells about how many invoices and plan changes there are.
    """
    c = current.select("customer_id", F.col("due_date_id").alias("day"),
                       to_money("total_amount").alias("total"),
                       to_money("paid_amount").alias("paid"))
    daily = c.groupBy("customer_id", "day").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("total").alias("billed"),
        F.sum("paid").alias("paid"))
    moves = fact_movement.select("customer_id", F.col("date_id").alias("day"), "movement_id",
                                 "new_product_id")
    held = as_of_lookup(daily, moves, "customer_id", "day", "movement_id", ["new_product_id"],
                        out="__plan", rows=rows)
    return (held.select("customer_id", key_month("day").alias("month"),
                        F.col("__plan.new_product_id").alias("product_id"),
                        "invoices", "billed", "paid")
            .groupBy("customer_id", "month", "product_id")
            .agg(F.sum("invoices").alias("invoices"), F.sum("billed").alias("billed"),
                 F.sum("paid").alias("paid")))


def _plan_names(stg_products: DataFrame) -> DataFrame:
    return sized_broadcast(stg_products.select(F.col("product_id").alias("__pid"), "product_name",
                                               "product_category"))


def revenue_by_plan_month(current: DataFrame, fact_movement: DataFrame,
                          stg_products: DataFrame, rows: int = 0) -> DataFrame:
    """Billed revenue per due month and the plan each customer held on the due date.

    Built on :func:`invoices_by_held_plan`, so the monthly totals over all
    plans (the NULL plan included) equal the billing summary's.  Counts per
    (customer, month, plan) are summed per (month, plan), which also gives
    the number of distinct customers without a distinct aggregate.
    """
    per_plan = invoices_by_held_plan(current, fact_movement, rows).groupBy("month", "product_id").agg(
        F.sum("invoices").cast("bigint").alias("invoices"),
        F.count("customer_id").alias("customers"),
        F.sum("billed").cast(MONEY_SUM).alias("billed"),
        F.sum("paid").cast(MONEY_SUM).alias("paid"))
    return (per_plan.join(_plan_names(stg_products), F.col("product_id") == F.col("__pid"), "left")
            .select("month", "product_id", "product_name", "product_category", "invoices",
                    "customers", "billed", "paid",
                    (F.col("billed") - F.col("paid")).cast(MONEY_SUM).alias("outstanding")))


def arpu_by_category_month(current: DataFrame, fact_movement: DataFrame,
                           stg_products: DataFrame, rows: int = 0) -> DataFrame:
    """Average billed revenue per billed customer, per plan category and due month.

    Invoices are attributed to the plan held on their due date
    (:func:`invoices_by_held_plan`); a customer billed under two plans of one
    category in a month counts once for it.  The NULL category holds
    invoices without a plan on record or with a plan missing from the
    catalog, so every current invoice is counted.  ``arpu`` is what customers were
    billed over their number; invoices without a customer are left out of it.
    """
    held = invoices_by_held_plan(current, fact_movement, rows)
    names = _plan_names(stg_products)
    per_customer = (held.join(names, F.col("product_id") == F.col("__pid"), "left")
                    .groupBy("customer_id", "month", "product_category")
                    .agg(F.sum("invoices").alias("invoices"), F.sum("billed").alias("billed")))
    per_category = per_customer.groupBy("month", "product_category").agg(
        F.count("customer_id").alias("customers"),
        F.sum("invoices").cast("bigint").alias("invoices"),
        F.sum("billed").cast(MONEY_SUM).alias("billed"),
        F.sum(F.when(F.col("customer_id").isNotNull(), F.col("billed"))).alias("__known"))
    return per_category.select(
        "month", "product_category", "customers", "invoices", "billed",
        F.when(F.col("customers") > 0, F.col("__known").cast("double") / F.col("customers"))
        .alias("arpu"))


def revenue_leakage_by_month(current: DataFrame, fact_movement: DataFrame,
                             stg_products: DataFrame, rows: int = 0) -> DataFrame:
    """Customer months billed less than the monthly fee of the plan they held.

    Current invoices are attributed to the plan held on their due date
    (:func:`invoices_by_held_plan`); every (customer, month, plan) with a
    plan in the catalog is compared with that plan's monthly fee.  Per due
    month: customer months checked, those billed below the fee, their total
    shortfall (fee minus billed) and the share that fell short.  Invoices
    without a known plan are not checked.
    """
    fees = sized_broadcast(stg_products.select(F.col("product_id").alias("__pid"), "monthly_fee"))
    held = invoices_by_held_plan(current, fact_movement, rows).join(
        fees, F.col("product_id") == F.col("__pid"), "inner")
    short = F.col("billed") < F.col("monthly_fee")
    monthly = held.groupBy("month").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count(F.when(short, 1)).alias("short"),
        money_sum(F.when(short, F.col("monthly_fee") - F.col("billed"))).alias("__shortfall"))
    return monthly.select(
        "month", "checked", "short",
        F.coalesce("__shortfall", F.lit(0).cast(MONEY_SUM)).alias("shortfall"),
        (F.col("short") / F.col("checked")).cast("double").alias("short_share"))

def collection_recovery_by_month(versions: DataFrame, order: str) -> DataFrame:
    """Invoices that first arrived as Overdue, and how many of them were later paid, per due month.

    ``versions`` holds every arrived row of the raw invoices plus the
    arrival-order column ``order``.  Per invoice_id the first and the last
    arrived versions are taken; an invoice counts as overdue when its first
    version says ``Overdue`` and as recovered when its last version says
    ``Paid``.  Reported per due month (of the last version): overdue
    invoices and their billed amount, recovered invoices, the amount they
    paid, the recovery rate and the mean days from due date to payment
    (recovered invoices with a payment date).

    Both versions come from one grouped ``min_by``/``max_by`` on arrival
    order, computed partially on every task, so an invoice's versions are
    never gathered in one place.
    """
    first = F.min_by(F.col("invoice_status"), F.col(order))
    last = F.max_by(F.struct("invoice_status", "due_date_id", "payment_date_id", "total_amount",
                             "paid_amount"), F.col(order))
    per_invoice = (versions.groupBy("invoice_id")
                   .agg(first.alias("first_status"), last.alias("__last"))
                   .filter(F.col("first_status") == F.lit("Overdue"))
                   .select("invoice_id", F.col("__last.*")))
    due = key_to_date("due_date_id")
    paid_on = key_to_date("payment_date_id")
    recovered = F.col("invoice_status") == F.lit("Paid")
    monthly = (per_invoice.select(F.trunc(due, "month").alias("month"), recovered.alias("__rec"),
                                  to_money("total_amount").alias("total"), to_money("paid_amount").alias("paid"),
                                  F.datediff(paid_on, due).alias("__days"))
               .groupBy("month").agg(
                   F.count(F.lit(1)).alias("overdue_invoices"),
                   money_sum("total").alias("overdue_amount"),
                   F.count(F.when(F.col("__rec"), 1)).alias("recovered_invoices"),
                   money_sum(F.when(F.col("__rec"), F.col("paid"))).alias("__recovered_amount"),
                   F.avg(F.when(F.col("__rec"), F.col("__days"))).alias("avg_days_to_recover")))
    return monthly.select(
        "month", "overdue_invoices", "overdue_amount", "recovered_invoices",
        F.coalesce("__recovered_amount", F.lit(0).cast(MONEY_SUM)).alias("recovered_amount"),
        (F.col("recovered_invoices") / F.col("overdue_invoices")).cast("double").alias("recovery_rate"),
        F.col("avg_days_to_recover").cast("double").alias("avg_days_to_recover"))

AGING_BUCKETS = ((1, 30, "1-30"), (31, 60, "31-60"), (61, 90, "61-90"), (91, 180, "91-180"))


def aging_bucket(days):
    """Days-past-due bucket label."""
    expr = None
    for lo, hi, label in AGING_BUCKETS:
        cond = days.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("181+"))


def receivables_aging(current: DataFrame, dim_customer: DataFrame,
                      as_of: _dt.date | str) -> DataFrame:
    """Overdue receivables by payment method and days-past-due bucket."""
    overdue = (classify_current(current, as_of)
               .filter(F.col("payment_status") == "Overdue")
               .withColumn("days", F.datediff(as_date_literal(as_of), F.col("due"))))
    # Reduce to (customer, bucket) before meeting the customer table.
    per_customer = (overdue.groupBy("customer_id", aging_bucket(F.col("days")).alias("aging_bucket"))
                    .agg(F.count(F.lit(1)).alias("invoices"),
                         F.sum(F.col("total") - F.col("paid")).alias("outstanding")))
    methods = dim_customer.select(F.col("customer_id").alias("__cid"), "payment_method")
    joined = per_customer.join(methods, per_customer["customer_id"] == methods["__cid"], "left")
    return joined.groupBy("payment_method", "aging_bucket").agg(
        F.sum("invoices").cast("bigint").alias("invoices"),
        F.sum("outstanding").cast(MONEY_SUM).alias("outstanding"))


def invoice_outstanding_amount(stg_billing: DataFrame) -> DataFrame:
    """Amount still owed on each invoice row (negative for credits and overpayments)."""
    return stg_billing.select(
        "invoice_id", "customer_id", "invoice_status",
        (F.col("total_amount") - F.col("paid_amount")).cast("decimal(11,2)").alias("outstanding_amount"))


def invoice_payment_status(int_billing: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Payment behaviour, credit band and days past due of each invoice row."""
    return int_billing.select(
        "invoice_id", "customer_id",
        payment_status("invoice_status", "payment_date_id", "due_date_id", as_of).alias("payment_status"),
        score_range("credit_score").alias("score_range"),
        days_past_due("payment_date_id", "due_date_id", as_of).cast("int").alias("days_past_due"))


def customer_payment_behaviour(current: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Per-customer invoice counts, payment timing and amounts (unknown and NULL ids too)."""
    c = classify_current(current, as_of)
    known = in_calendar(F.col("due"), as_of) & in_calendar(F.col("paid_on"), as_of)
    c = c.withColumn("days_to_pay", F.when(known, F.datediff("paid_on", "due")))
    is_paid = F.col("invoice_status") == "Paid"
    agg = c.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.count(F.when(is_paid, 1)).alias("paid_invoices"),
        F.count(F.when(F.col("payment_status") == "Overdue", 1)).alias("overdue_invoices"),
        F.avg("days_to_pay").alias("avg_days_to_pay"),
        money_sum("paid").alias("total_paid"),
        money_sum(F.col("total") - F.col("paid")).alias("outstanding_amount"),
        (F.count(F.when(is_paid & (F.col("paid_on") <= F.col("due")), 1))
         / F.count(F.lit(1))).alias("on_time_share"),
        F.max("paid_on").alias("last_payment_date"))
    return agg.withColumn("days_since_last_payment",
                          F.datediff(as_date_literal(as_of), F.col("last_payment_date")).cast("int"))


def receivables_rollforward(current: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Opening balance, charges, collections and closing balance of every month.

    An invoice's total is charged on its due day; what was paid is collected on the
    payment day, or on the due day if none is known.  Entries after ``as_of`` don't count, each
    by its own day.  Months run without gaps from the first entry to ``as_of``.

    Entries are summed per month first, so the running balance is a window over one row per
    month of history.
    """
    day, due = as_date_literal(as_of), key_to_date("due_date_id")
    nothing = F.lit(0).cast(MONEY_SUM)
    total, paid = (to_money(c).cast(MONEY_SUM) for c in ("total_amount", "paid_amount"))
    entries = current.select(F.inline(F.array(
        F.struct(due.alias("day"), total.alias("charged"), nothing.alias("collected")),
        F.struct(F.coalesce(key_to_date("payment_date_id"), due).alias("day"), nothing.alias("charged"),
                 paid.alias("collected"))))).filter(F.col("day") <= day)
    sums = entries.groupBy(F.trunc("day", "month").alias("month")).agg(
        *[F.sum(c).cast(MONEY_SUM).alias(c) for c in ("charged", "collected")])
    months = sums.agg(F.min("month").alias("first")).select(
        F.explode(F.sequence("first", F.trunc(day, "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    flows = months.join(sums, "month", "left").select(
        "month", *[F.coalesce(c, nothing).alias(c) for c in ("charged", "collected")])
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = (F.sum("charged").over(running) - F.sum("collected").over(running)).cast(MONEY_SUM)
    return flows.withColumn("closing", closing).select(
        "month", (F.col("closing") - F.col("charged") + F.col("collected")).cast(MONEY_SUM).alias("opening"),
        "charged", "collected", "closing")


# ---------------------------------------------------------------- campaigns

def distinct_dispatches(fact_campaign_dispatch: DataFrame) -> DataFrame:
    """Campaign messages with each dispatch_id once (its copies are identical)."""
    return fact_campaign_dispatch.dropDuplicates(["dispatch_id"])


def campaign_click_rates(fact_campaign_dispatch: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Messages, recipients, clicks and click rate for every campaign."""
    d = distinct_dispatches(fact_campaign_dispatch)
    per_campaign = d.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("dispatches"),
        F.countDistinct("customer_id").alias("recipients"),
        F.count(F.when(F.col("clicked_link"), 1)).alias("clicks"),
        F.count("clicked_link").alias("__known"))
    return finish_click_rates(per_campaign, dim_campaign)


def finish_click_rates(per_campaign: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Attach campaign attributes; campaigns never sent get zero counts."""
    camps = dim_campaign.select("campaign_id", "campaign_name", "dispatch_channel")
    j = camps.join(per_campaign, "campaign_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "campaign_id", "campaign_name", "dispatch_channel",
        F.coalesce("dispatches", zero).alias("dispatches"),
        F.coalesce("recipients", zero).alias("recipients"),
        F.coalesce("clicks", zero).alias("clicks"),
        F.when(F.col("__known") > 0, F.col("clicks") / F.col("__known")).cast("double").alias("click_rate"))


def movement_revenue_impact(stg_movements: DataFrame) -> DataFrame:
    """Monthly revenue change of each plan change, net of its discount."""
    return stg_movements.select(
        "movement_id", "customer_id", "movement_type",
        revenue_impact().alias("revenue_impact"))


def revenue_impact():
    """new_value - previous_value - applied_discount on staged 2-place values."""
    return (F.col("new_value") - F.col("previous_value") - F.col("applied_discount")).cast("decimal(12,2)")


def campaign_conversions(attributed: DataFrame, fact_campaign_dispatch: DataFrame,
                         dim_campaign: DataFrame) -> DataFrame:
    """Per campaign: credited plan changes, their revenue and converted recipients.

    ``attributed`` is the movement table after campaign attribution.  A
    recipient converted when an attributed change of the campaign is dated on
    or after some message of it to them, i.e. when their latest attributed
    change is not before their first message.  Both sides are reduced to one
    row per (campaign, customer) before they meet.
    """
    moves = (attributed.filter(F.col("conversion_campaign_id").isNotNull())
             .select(F.col("conversion_campaign_id").alias("campaign_id"), "customer_id",
                     key_to_date("date_id").alias("day"),
                     (to_money("new_value") - to_money("previous_value")
                      - to_money("applied_discount")).alias("impact")))
    move_stats = moves.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("attributed_movements"),
        F.countDistinct("customer_id").alias("attributed_customers"),
        F.sum("impact").cast(MONEY_SUM).alias("revenue_impact"))
    last_move = (moves.filter(F.col("customer_id").isNotNull())
                 .groupBy("campaign_id", "customer_id").agg(F.max("day").alias("last_move")))
    first_msg = (fact_campaign_dispatch.filter(F.col("customer_id").isNotNull())
                 .select("campaign_id", "customer_id", key_to_date("date_id").alias("day"))
                 .groupBy("campaign_id", "customer_id").agg(F.min("day").alias("first_msg")))
    recipients = first_msg.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("recipients"))
    converted = (first_msg.join(last_move, ["campaign_id", "customer_id"], "inner")
                 .filter(F.col("last_move") >= F.col("first_msg"))
                 .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("converted_recipients")))
    zero = F.lit(0).cast("bigint")
    out = (dim_campaign.select("campaign_id")
           .join(move_stats, "campaign_id", "left")
           .join(recipients, "campaign_id", "left")
           .join(converted, "campaign_id", "left"))
    return out.select(
        "campaign_id",
        F.coalesce("attributed_movements", zero).alias("attributed_movements"),
        F.coalesce("attributed_customers", zero).alias("attributed_customers"),
        F.coalesce("revenue_impact", F.lit(0).cast(MONEY_SUM)).alias("revenue_impact"),
        F.coalesce("recipients", zero).alias("recipients"),
        F.coalesce("converted_recipients", zero).alias("converted_recipients"),
        F.when(F.col("recipients") > 0,
               F.coalesce("converted_recipients", zero) / F.col("recipients")).cast("double")
        .alias("conversion_rate"))



def campaign_uplift_by_channel(dim_customer: DataFrame, dim_campaign: DataFrame,
                               fact_campaign_dispatch: DataFrame, fact_movement: DataFrame,
                               as_of: _dt.date | str) -> DataFrame:
    """Conversion rate of messaged versus not-messaged customers per dispatch channel.

    Every campaign is compared with its own audience: the customers whose
    active period (from signup to cancellation or ``as_of``, both ends
    included; ids with several rows take the span of their active rows)
    overlaps the campaign's run.  A customer converted for a campaign when
    they made a plan change other than a cancellation during its run; the
    messaged group received at least one of its messages.  Counts are of
    (customer, campaign) pairs, summed over the channel's campaigns, and
    ``uplift`` is the messaged minus the not-messaged conversion rate.

    The audience size per campaign is counted without pairing customers and
    campaigns: customers are counted per signup day and per end day, and a
    campaign's audience is the signups up to its last day minus the periods
    ended before its first day.  Only recipients and converters are paired
    with campaigns (each at most once per catalog campaign), plan changes
    meet the campaigns' days through a broadcast equi-join, and recipients
    are reduced to distinct pairs by a partial aggregate, so a campaign
    holding a large share of all messages costs no more than the rest.
    """
    end = window_end("cancellation_date", as_of)
    spans = (dim_customer.filter(F.col("customer_id").isNotNull()
                                 & has_active_window("signup_date", "cancellation_date", as_of))
             .groupBy("customer_id")
             .agg(F.min("signup_date").alias("since"), F.max(end).alias("until")))
    camps = sized_broadcast(dim_campaign.filter(F.col("campaign_id").isNotNull())
                            .select("campaign_id", "dispatch_channel", "start_date", "end_date"))
    edges = F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("s"), F.lit(0).alias("e")),
                    F.struct(F.col("until").alias("day"), F.lit(0).alias("s"), F.lit(1).alias("e")))
    per_day = (spans.select(F.inline(edges)).groupBy("day")
               .agg(F.sum("s").alias("signed"), F.sum("e").alias("ended")))
    signed_by = (camps.join(per_day, F.col("day") <= F.col("end_date"), "inner")
                 .groupBy("campaign_id").agg(F.sum("signed").alias("__signed")))
    ended_before = (camps.join(per_day, F.col("day") < F.col("start_date"), "inner")
                    .groupBy("campaign_id").agg(F.sum("ended").alias("__ended")))

    recipients = (fact_campaign_dispatch
                  .filter(F.col("customer_id").isNotNull() & F.col("campaign_id").isNotNull())
                  .select("campaign_id", "customer_id").distinct()
                  .withColumn("messaged", F.lit(True)))
    run_days = sized_broadcast(dim_campaign.filter(F.col("end_date") >= F.col("start_date"))
                               .select(F.col("campaign_id").alias("__cid"),
                                       F.explode(F.sequence("start_date", "end_date")).alias("__day")))
    moves = (fact_movement.filter(F.col("customer_id").isNotNull()
                                  & (F.col("movement_type") != F.lit("Cancellation")))
             .select("customer_id", key_to_date("date_id").alias("__day")))
    converters = (moves.join(run_days, "__day", "inner")
                  .select(F.col("__cid").alias("campaign_id"), "customer_id").distinct()
                  .withColumn("converted", F.lit(True)))
    pairs = (recipients.join(converters, ["campaign_id", "customer_id"], "full")
             .join(spans, "customer_id", "inner")
             .join(camps.select(F.col("campaign_id").alias("__k"), "start_date", "end_date"),
                   F.col("campaign_id") == F.col("__k"), "inner")
             .filter((F.col("since") <= F.col("end_date")) & (F.col("until") >= F.col("start_date"))))
    messaged = F.coalesce(F.col("messaged"), F.lit(False))
    converted = F.coalesce(F.col("converted"), F.lit(False))
    per_campaign = pairs.groupBy("campaign_id").agg(
        F.count(F.when(messaged, 1)).alias("__messaged"),
        F.count(F.when(messaged & converted, 1)).alias("__messaged_converted"),
        F.count(F.when(converted, 1)).alias("__converted"))

    zero = F.lit(0).cast("bigint")
    c = (camps.join(signed_by, "campaign_id", "left").join(ended_before, "campaign_id", "left")
         .join(per_campaign, "campaign_id", "left")
         .select("campaign_id", "dispatch_channel",
                 (F.coalesce("__signed", zero) - F.coalesce("__ended", zero)).alias("eligible"),
                 F.coalesce("__messaged", zero).alias("messaged"),
                 F.coalesce("__messaged_converted", zero).alias("messaged_converted"),
                 F.coalesce("__converted", zero).alias("converted")))
    per_channel = c.groupBy("dispatch_channel").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("eligible").cast("bigint").alias("eligible"),
        F.sum("messaged").cast("bigint").alias("messaged"),
        F.sum("messaged_converted").cast("bigint").alias("messaged_converted"),
        F.sum("converted").cast("bigint").alias("__converted"))

    def rate(num, den):
        return F.when(F.col(den) > 0, F.col(num) / F.col(den)).cast("double")

    out = (per_channel
           .withColumn("not_messaged", F.col("eligible") - F.col("messaged"))
           .withColumn("not_messaged_converted", F.col("__converted") - F.col("messaged_converted"))
           .withColumn("messaged_rate", rate("messaged_converted", "messaged"))
           .withColumn("not_messaged_rate", rate("not_messaged_converted", "not_messaged")))
    return out.select("dispatch_channel", "campaigns", "eligible", "messaged", "messaged_converted",
                      "messaged_rate", "not_messaged", "not_messaged_converted", "not_messaged_rate",
                      (F.col("messaged_rate") - F.col("not_messaged_rate")).alias("uplift"))

# ---------------------------------------------------------------- plan changes

def plan_movement_matrix(int_movements: DataFrame) -> DataFrame:
    """Counts and revenue impact from each plan category to each other, per type."""
    return int_movements.groupBy("movement_type", "previous_product_category",
                                 "new_product_category").agg(
        F.count(F.lit(1)).alias("movements"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum(F.col("new_value") - F.col("previous_value") - F.col("applied_discount"))
        .cast(MONEY_SUM).alias("revenue_impact"))


def plan_subscriber_flow(fact_movement: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Subscribers gained and lost per plan and month, with running totals and run-rate revenue.

    Every plan change of a known account moves one subscriber out of its
    previous plan and into its new plan (a new customer only gains, a
    cancellation only loses); plans missing from the catalog are left out.
    The changes are counted per (plan, month) first, so the running total is
    a window over one plan's months only - a few hundred rows, however many
    movements there are.  ``subscribers`` is the net number of subscribers the
    recorded changes have brought to the plan by the end of the month, and
    ``run_rate_revenue`` prices them at the plan's monthly fee.
    """
    m = fact_movement.filter(F.col("customer_id").isNotNull())
    month = key_month("date_id")
    flows = (m.select(F.col("new_product_id").alias("product_id"), month.alias("month"),
                      F.lit(1).alias("gained"), F.lit(0).alias("lost"))
             .filter(F.col("product_id").isNotNull())
             .unionByName(m.select(F.col("previous_product_id").alias("product_id"), month.alias("month"),
                                   F.lit(0).alias("gained"), F.lit(1).alias("lost"))
                          .filter(F.col("product_id").isNotNull())))
    fees = sized_broadcast(stg_products.select(F.col("product_id").alias("__pid"), "monthly_fee"))
    per_month = (flows.groupBy("product_id", "month")
                 .agg(F.sum("gained").cast("bigint").alias("gained"),
                      F.sum("lost").cast("bigint").alias("lost"))
                 .join(fees, F.col("product_id") == F.col("__pid"), "inner").drop("__pid"))
    running = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    subscribers = F.sum(F.col("gained") - F.col("lost")).over(running)
    return (per_month
            .withColumn("net_change", F.col("gained") - F.col("lost"))
            .withColumn("subscribers", subscribers.cast("bigint"))
            .select("product_id", "month", "gained", "lost", "net_change", "subscribers",
                    (F.col("subscribers") * F.col("monthly_fee")).cast(MONEY_SUM).alias("run_rate_revenue")))



def plan_tenure(fact_movement: DataFrame, stg_products: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """How long customers stay on each plan.

    Every plan change of a known customer that leaves them on a plan starts
    a spell on that plan; the spell ends at the customer's next plan change
    (of any type, on a later day).  Several changes on one day count as the
    last of them (highest movement_id).  Per plan: spells started, spells
    completed and their mean length in days, and spells still open with
    their mean age at ``as_of``.  Plans missing from the catalog keep NULL
    names.

    Changes are first reduced to one row per (customer, day), so the ``lead``
    over one customer's rows is bounded by the days of history, however many
    changes a single account records.
    """
    daily = (fact_movement.filter(F.col("customer_id").isNotNull() & F.col("date_id").isNotNull())
             .groupBy("customer_id", "date_id")
             .agg(F.max_by(F.col("new_product_id"), F.col("movement_id")).alias("product_id")))
    next_change = F.lead("date_id").over(Window.partitionBy("customer_id").orderBy("date_id"))
    spells = daily.withColumn("__next", next_change).filter(F.col("product_id").isNotNull())
    start = key_to_date("date_id")
    completed = F.col("__next").isNotNull()
    per_plan = (spells.select("product_id", completed.alias("__done"),
                              F.datediff(key_to_date("__next"), start).alias("__len"),
                              F.datediff(as_date_literal(as_of), start).alias("__age"))
                .groupBy("product_id").agg(
                    F.count(F.lit(1)).alias("spells"),
                    F.count(F.when(F.col("__done"), 1)).alias("completed_spells"),
                    F.avg(F.when(F.col("__done"), F.col("__len"))).cast("double").alias("avg_completed_days"),
                    F.count(F.when(~F.col("__done"), 1)).alias("open_spells"),
                    F.avg(F.when(~F.col("__done"), F.col("__age"))).cast("double").alias("avg_open_days")))
    plans = sized_broadcast(stg_products.select(F.col("product_id").alias("__pid"), "product_name",
                                                "product_category"))
    return (per_plan.join(plans, F.col("product_id") == F.col("__pid"), "left")
            .select("product_id", "product_name", "product_category", "spells", "completed_spells",
                    "avg_completed_days", "open_spells", "avg_open_days"))


def plan_migration_paths(fact_movement: DataFrame) -> DataFrame:
    """How many customers followed each sequence of plans.

    A customer's path starts with the plan they left at their first recorded
    change (when that change names one) and continues with the plan they
    held after each day's last change; a change that leaves no plan (a
    cancellation) shows as ``none``.  Plans are written as their ids joined
    by `` > ``.  Per path: customers and the number of plans in it.

    Changes are first reduced to one row per (customer, day) - the first
    change's previous plan and the last change's new plan - so the list
    gathered per customer holds at most one entry per day of history, however
    many changes an account records; the paths are then counted with a
    grouped aggregate.
    """
    daily = (fact_movement.filter(F.col("customer_id").isNotNull() & F.col("date_id").isNotNull())
             .groupBy("customer_id", "date_id")
             .agg(F.min_by(F.col("previous_product_id"), F.col("movement_id")).alias("first_prev"),
                  F.max_by(F.col("new_product_id"), F.col("movement_id")).alias("last_new")))
    steps = F.array_sort(F.collect_list(F.struct("date_id", "first_prev", "last_new")))
    per_customer = daily.groupBy("customer_id").agg(steps.alias("__steps"))
    start = F.element_at(F.col("__steps"), 1)["first_prev"]
    after = F.transform(F.col("__steps"),
                        lambda st: F.coalesce(st["last_new"].cast("string"), F.lit("none")))
    plans = F.when(start.isNull(), after).otherwise(F.concat(F.array(start.cast("string")), after))
    return (per_customer.select(plans.alias("__plans"))
            .groupBy(F.array_join("__plans", " > ").alias("path"))
            .agg(F.count(F.lit(1)).alias("customers"), F.first(F.size("__plans")).alias("plans"))
            .select("path", F.col("plans").cast("int").alias("plans"), "customers"))

# ---------------------------------------------------------------- customers

def customer_active_window(dim_customer: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Each customer's active period and whether it is non-empty."""
    return dim_customer.select(
        "customer_id", "signup_date",
        window_end("cancellation_date", as_of).alias("window_end"),
        has_active_window("signup_date", "cancellation_date", as_of).alias("has_active_window"))


def _cancelled_by(as_of: _dt.date | str):
    c = F.col("cancellation_date")
    return c.isNotNull() & (c <= as_date_literal(as_of))


def churn_by_signup_cohort(dim_customer: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Customers, cancellations and first-year cancellations per signup month."""
    cancelled = _cancelled_by(as_of)
    first_year = cancelled & (F.datediff("cancellation_date", "signup_date") <= 365)
    return (dim_customer.groupBy(F.trunc("signup_date", "month").alias("signup_month"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count(F.when(cancelled, 1)).alias("cancelled"),
                 F.count(F.when(first_year, 1)).alias("cancelled_first_year"))
            .withColumn("churn_rate", (F.col("cancelled") / F.col("customers")).cast("double")))



def retention_by_signup_cohort(dim_customer: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Share of each signup month's customers still active 0, 1, 2, ... months after signup.

    A customer is observed at month ``k`` when the k-th monthly anniversary of
    the signup lies on or before ``as_of``, and retained at ``k`` when they
    had not cancelled by that anniversary (the cancellation date lies after
    it).  Customers without a signup date, or signed up after ``as_of``, are
    left out; an account cancelled on its signup day is observed at month 0
    but never retained.

    Each customer reduces to two numbers (months observed, months retained),
    which are counted per cohort in one aggregate; the curve is then a
    running count from the longest tenure down, a window over one cohort's
    months only (a few hundred rows at most), however many customers there
    are.
    """
    signup, cancelled, day = F.col("signup_date"), F.col("cancellation_date"), as_date_literal(as_of)
    observed = whole_months_until(signup, day)
    kept = F.when(cancelled.isNull(), observed).otherwise(
        F.least(observed, whole_months_until(signup, cancelled, strict=True)))
    counts = (dim_customer.filter(signup.isNotNull() & (signup <= day))
              .groupBy(F.trunc(signup, "month").alias("signup_month"),
                       observed.alias("observed"), kept.alias("kept"))
              .agg(F.count(F.lit(1)).alias("n")))
    seen = counts.groupBy("signup_month", F.col("observed").alias("k")).agg(F.sum("n").alias("n_seen"))
    stayed = (counts.filter(F.col("kept") >= 0)
              .groupBy("signup_month", F.col("kept").alias("k")).agg(F.sum("n").alias("n_kept")))
    grid = (counts.groupBy("signup_month").agg(F.max("observed").alias("top"))
            .select("signup_month", F.explode(F.sequence(F.lit(0), F.col("top"))).alias("k")))
    from_top = (Window.partitionBy("signup_month").orderBy(F.col("k").desc())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    j = (grid.join(seen, ["signup_month", "k"], "left").join(stayed, ["signup_month", "k"], "left")
         .withColumn("customers", F.sum(F.coalesce("n_seen", F.lit(0))).over(from_top).cast("bigint"))
         .withColumn("retained", F.sum(F.coalesce("n_kept", F.lit(0))).over(from_top).cast("bigint")))
    return j.select("signup_month", F.col("k").cast("int").alias("months_since_signup"),
                    "customers", "retained",
                    (F.col("retained") / F.col("customers")).cast("double").alias("retention_rate"))


def subscriber_base_by_month(dim_customer: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Opening base, new subscribers, cancellations, closing base and churn rate per month.

    A customer is a subscriber from the signup day until the cancellation
    day (excluded).  Months run from the first signup month to the month of
    ``as_of``; signups and cancellations dated after ``as_of`` are not yet
    counted.  Rows without a signup date or cancelled before signing up are
    left out.  ``churn_rate`` is the month's cancellations over its opening
    base (NULL when the base is empty).

    Customers are counted per month of signup and of cancellation, and the
    base is a running sum over the months - a few hundred rows however many
    customers there are, which is why that window needs no partition key.
    """
    day = as_date_literal(as_of)
    signup, cancelled = F.col("signup_date"), F.col("cancellation_date")
    valid = dim_customer.filter(signup.isNotNull() & (signup <= day)
                                & (cancelled.isNull() | (cancelled >= signup)))
    joined = valid.groupBy(F.trunc(signup, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("__new"))
    left = (valid.filter(cancelled.isNotNull() & (cancelled <= day))
            .groupBy(F.trunc(cancelled, "month").alias("month")).agg(F.count(F.lit(1)).alias("__left")))
    months = valid.agg(F.min("signup_date").alias("__first")).select(
        F.explode(F.sequence(F.trunc("__first", "month"), F.trunc(day, "month"),
                             F.expr("INTERVAL 1 MONTH"))).alias("month"))
    zero = F.lit(0).cast("bigint")
    flows = (months.join(joined, "month", "left").join(left, "month", "left")
             .select("month", F.coalesce("__new", zero).alias("new_subscribers"),
                     F.coalesce("__left", zero).alias("cancellations")))
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("new_subscribers") - F.col("cancellations")).over(running).cast("bigint")
    out = flows.withColumn("closing_subscribers", closing).withColumn(
        "opening_subscribers",
        F.col("closing_subscribers") - F.col("new_subscribers") + F.col("cancellations"))
    return out.select(
        "month", "opening_subscribers", "new_subscribers", "cancellations", "closing_subscribers",
        F.when(F.col("opening_subscribers") > 0,
               F.col("cancellations") / F.col("opening_subscribers")).cast("double").alias("churn_rate"))

def ticket_band(n):
    """Band of a support-ticket count."""
    return (F.when(n == 0, F.lit("0")).when(n == 1, F.lit("1")).when(n == 2, F.lit("2"))
            .when(n <= 4, F.lit("3-4")).otherwise(F.lit("5+")))


def churn_by_ticket_count(dim_customer: DataFrame, fact_support_tickets: DataFrame,
                          as_of: _dt.date | str) -> DataFrame:
    """Cancellation rate of customers grouped by how many tickets they opened."""
    tickets = (fact_support_tickets.groupBy(F.col("customer_id").alias("__cid"))
               .agg(F.count(F.lit(1)).alias("tickets")))
    c = dim_customer.join(tickets, dim_customer["customer_id"] == tickets["__cid"], "left")
    banded = c.select(ticket_band(F.coalesce("tickets", F.lit(0))).alias("ticket_band"),
                      _cancelled_by(as_of).alias("cancelled"))
    return (banded.groupBy("ticket_band")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count(F.when(F.col("cancelled"), 1)).alias("cancelled"))
            .withColumn("churn_rate", (F.col("cancelled") / F.col("customers")).cast("double")))


def customer_profile(dim_customer: DataFrame, stg_products: DataFrame, fact_movement: DataFrame,
                     current: DataFrame, fact_usage: DataFrame, fact_support_tickets: DataFrame,
                     as_of: _dt.date | str) -> DataFrame:
    """One profile per customer: current plan, last change, paid, usage, tickets, tenure.

    Each fact is first reduced to one row per customer_id; the customer table
    is then left-joined to the four small per-customer results.
    """
    order = F.struct("date_id", "movement_id")
    last_move = (fact_movement.filter(F.col("customer_id").isNotNull())
                 .groupBy("customer_id")
                 .agg(F.max_by(F.struct("new_product_id", "date_id"), order).alias("__m"))
                 .select(F.col("customer_id").alias("__cm"),
                         F.col("__m.new_product_id").alias("current_product_id"),
                         key_to_date(F.col("__m.date_id")).alias("last_movement_date")))
    fees = sized_broadcast(stg_products.select(F.col("product_id").alias("__pid"),
                                               F.col("monthly_fee").alias("current_monthly_fee")))
    last_move = last_move.join(fees, last_move["current_product_id"] == fees["__pid"], "left").drop("__pid")

    paid = (current.filter(F.col("customer_id").isNotNull())
            .groupBy(F.col("customer_id").alias("__cp"))
            .agg(money_sum(to_money("paid_amount")).alias("__paid")))

    monthly = (distinct_usage(fact_usage)
               .select("customer_id", key_month("date_ref_id").alias("month"),
                       to_money("data_usage_gb").alias("gb"))
               .groupBy("customer_id", "month").agg(F.sum("gb").alias("gb")))
    usage = (monthly.groupBy(F.col("customer_id").alias("__cu"))
             .agg(F.avg(F.col("gb").cast("double")).alias("avg_monthly_usage_gb")))

    tickets = (fact_support_tickets.groupBy(F.col("customer_id").alias("__ct"))
               .agg(F.count(F.lit(1)).alias("__tickets")))

    c = dim_customer.select("customer_id", "signup_date")
    c = (c.join(last_move, c["customer_id"] == last_move["__cm"], "left")
         .join(paid, c["customer_id"] == paid["__cp"], "left")
         .join(usage, c["customer_id"] == usage["__cu"], "left")
         .join(tickets, c["customer_id"] == tickets["__ct"], "left"))
    return c.select(
        "customer_id", "current_product_id", "current_monthly_fee", "last_movement_date",
        F.coalesce("__paid", F.lit(0).cast(MONEY_SUM)).alias("total_paid"),
        "avg_monthly_usage_gb",
        F.coalesce("__tickets", F.lit(0).cast("bigint")).alias("support_tickets"),
        F.datediff(as_date_literal(as_of), F.col("signup_date")).cast("int").alias("days_as_customer"))



def _tenure_months(as_of: _dt.date | str):
    """(months observed by ``as_of``, months retained) of a customer row, as in the retention curve."""
    signup, cancelled, day = F.col("signup_date"), F.col("cancellation_date"), as_date_literal(as_of)
    observed = whole_months_until(signup, day)
    kept = F.when(cancelled.isNull(), observed).otherwise(
        F.least(observed, whole_months_until(signup, cancelled, strict=True)))
    return observed, kept


def monthly_survival(dim_customer: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Pooled share of customers still active ``k`` whole months after signup.

    Every customer observed for month ``k`` who was still active at month
    ``k - 1`` is at risk of leaving in it; the month's stay rate is one
    minus the share who left, and ``survival`` is the running product of the
    stay rates (1 at month 0), a Kaplan-Meier estimate over all signup
    cohorts.  Customers are counted per retained month (and per retained
    month equal to observed month), so the curve comes from one aggregate
    and running sums over at most one row per month of history.
    Columns: ``k``, ``survival``, ``remaining`` (the sum of survival over the
    months after ``k``, up to the longest tenure anyone was retained).
    """
    observed, kept = _tenure_months(as_of)
    signup, day = F.col("signup_date"), as_date_literal(as_of)
    per = (dim_customer.filter(signup.isNotNull() & (signup <= day))
           .select(observed.alias("o"), kept.alias("v")).filter(F.col("v") >= 0)
           .groupBy("v").agg(F.count(F.lit(1)).alias("n_kept"),
                             F.count(F.when(F.col("o") == F.col("v"), 1)).alias("n_censored")))
    grid = per.agg(F.max("v").alias("top")).select(F.explode(F.sequence(F.lit(0), F.col("top"))).alias("v"))
    by_v = grid.join(per, "v", "left").na.fill(0, ["n_kept", "n_censored"])
    from_top = Window.orderBy(F.col("v").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up = Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Leaving in month v + 1: retained exactly v months but observed longer.
    steps = (by_v.withColumn("at_risk", F.sum("n_kept").over(from_top) - F.col("n_censored"))
             .withColumn("left", F.col("n_kept") - F.col("n_censored"))
             .select((F.col("v") + 1).alias("k"),
                     F.when(F.col("at_risk") > 0, 1 - F.col("left") / F.col("at_risk"))
                     .otherwise(F.lit(1.0)).alias("stay")))
    curve = (grid.select(F.col("v").alias("k"))
             .join(steps, "k", "left")
             .withColumn("survival", F.coalesce(F.product(F.coalesce("stay", F.lit(1.0))).over(
                 Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(1.0))))
    after = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return curve.select("k", F.col("survival").cast("double").alias("survival"),
                        F.coalesce(F.sum("survival").over(after), F.lit(0.0)).cast("double").alias("remaining"))


def customer_lifetime_value(dim_customer: DataFrame, stg_products: DataFrame,
                            fact_movement: DataFrame, current: DataFrame,
                            as_of: _dt.date | str) -> DataFrame:
    """Paid to date plus expected future billing at the current plan's fee, per customer.

    ``tenure_months`` counts whole months from signup to ``as_of``.  An
    active customer (not cancelled by ``as_of``) is expected to stay
    ``expected_remaining_months`` more months: the sum over later months of
    the pooled survival curve (:func:`monthly_survival`) divided by its value
    at the customer's tenure.  ``expected_future_revenue`` prices those
    months at the monthly fee of the plan after the customer's latest plan
    change (0 for cancelled customers or without a plan on record), and
    ``lifetime_value`` adds what the customer paid on current invoice
    versions.  Customers without a signup date, or signing up after
    ``as_of``, get NULL tenure and are not active.

    Facts are reduced to one row per customer before they meet the customer
    table; the curve holds one row per month of history and is broadcast
    after a size check.
    """
    curve = sized_broadcast(monthly_survival(dim_customer, as_of)
                            .select(F.col("k").alias("__k"), "survival", "remaining"))
    order = F.struct("date_id", "movement_id")
    last_plan = (fact_movement.filter(F.col("customer_id").isNotNull())
                 .groupBy(F.col("customer_id").alias("__cm"))
                 .agg(F.max_by(F.col("new_product_id"), order).alias("__pid")))
    fees = sized_broadcast(stg_products.select(F.col("product_id").alias("__fp"), "monthly_fee"))
    last_plan = last_plan.join(fees, F.col("__pid") == F.col("__fp"), "left")
    paid = (current.filter(F.col("customer_id").isNotNull())
            .groupBy(F.col("customer_id").alias("__cp"))
            .agg(money_sum(to_money("paid_amount")).alias("__paid")))
    observed, _ = _tenure_months(as_of)
    day = as_date_literal(as_of)
    signup, cancelled = F.col("signup_date"), F.col("cancellation_date")
    known = signup.isNotNull() & (signup <= day)
    c = dim_customer.select(
        "customer_id", F.when(known, observed).alias("tenure_months"),
        (known & (cancelled.isNull() | (cancelled > day))).alias("active"))
    c = (c.join(curve, F.col("tenure_months") == F.col("__k"), "left")
         .join(last_plan, c["customer_id"] == F.col("__cm"), "left")
         .join(paid, c["customer_id"] == F.col("__cp"), "left"))
    remaining = (F.when(~F.col("active"), F.lit(0.0))
                 .when(F.col("survival") > 0, F.col("remaining") / F.col("survival"))
                 .when(F.col("tenure_months").isNotNull(), F.lit(0.0)))
    future = F.coalesce(F.col("monthly_fee").cast("double"), F.lit(0.0)) * F.col("expected_remaining_months")
    total_paid = F.coalesce(F.col("__paid"), F.lit(0).cast(MONEY_SUM))
    return (c.withColumn("expected_remaining_months", remaining.cast("double"))
            .select("customer_id", "tenure_months", "active",
                    F.col("monthly_fee").alias("current_monthly_fee"),
                    total_paid.alias("total_paid"),
                    "expected_remaining_months",
                    future.alias("expected_future_revenue"),
                    (total_paid.cast("double") + future).alias("lifetime_value")))

# ---------------------------------------------------------------- support

def support_ticket_volume(fact_support_tickets: DataFrame) -> DataFrame:
    """Tickets, unresolved tickets and customers per month, channel and reason.

    Channel, reason and status are trimmed and matched case-insensitively to
    their canonical spelling, so case and surrounding blanks never split a group.
    """
    t = fact_support_tickets.select(
        key_month("open_date_id").alias("month"),
        normalise_to_domain("support_channel", SUPPORT_CHANNELS).alias("support_channel"),
        normalise_to_domain("contact_reason", CONTACT_REASONS).alias("contact_reason"),
        normalise_to_domain("ticket_status", TICKET_STATUSES).alias("ticket_status"),
        "customer_id")
    unresolved = F.col("ticket_status").isNull() | (F.col("ticket_status") != "Resolved")
    return t.groupBy("month", "support_channel", "contact_reason").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(F.when(unresolved, 1)).alias("unresolved"),
        F.countDistinct("customer_id").alias("customers"))


def exact_medians(df: DataFrame, keys: list[str], value: str, width: float) -> DataFrame:
    """``keys`` and the exact ``median`` of ``value`` in each group, however large.

    A histogram with bins of ``width`` tells which bins hold the middle values; only the rows of
    these are sorted.
    """
    group = Window.partitionBy(*keys)
    upto = group.orderBy("__bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    binned = df.select(*keys, value, F.floor(F.col(value) / width).alias("__bin"))
    low, high = F.floor((F.col("__total") + 1) / 2), F.floor(F.col("__total") / 2) + 1
    bins = (binned.groupBy(*keys, "__bin").agg(F.count(F.lit(1)).alias("__n"))
            .withColumn("__total", F.sum("__n").over(group))
            .withColumn("__before", F.sum("__n").over(upto) - F.col("__n"))
            .filter((F.col("__before") < high) & (F.col("__before") + F.col("__n") >= low))
            .select(*[F.col(k).alias(f"__{k}") for k in keys], F.col("__bin").alias("__middle"), "__total", "__before"))
    same = F.col("__bin") == F.col("__middle")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__{k}"))
    rank = F.col("__before") + F.row_number().over(Window.partitionBy(*keys, "__bin").orderBy(value))
    return (binned.join(bins, same).withColumn("__rank", rank).filter(F.col("__rank").between(low, high))
            .groupBy(*keys).agg(F.avg(value).alias("median")))


def ticket_resolution_time(fact_support_tickets: DataFrame, fact_ticket_event: DataFrame) -> DataFrame:
    """Tickets, resolved and reopened ones, and hours to resolve per support channel and reason.

    A ticket counts as resolved if its last status is; its resolution is the first event of
    that last run of ``Resolved``.  It was reopened if another status ever followed ``Resolved``.
    Copies of an event count once; tickets without events count as tickets only.
    """
    in_order = Window.partitionBy("ticket_id").orderBy("changed_at", "event_id")
    resolved = F.coalesce(F.lower(F.trim("ticket_status")) == "resolved", F.lit(False))
    events = (fact_ticket_event.dropDuplicates(["event_id"])
              .select("ticket_id", "event_id", "changed_at", resolved.alias("resolved"))
              .withColumn("before", F.lag("resolved", 1, False).over(in_order)))
    run_start = F.when(F.col("resolved") & ~F.col("before"), F.col("changed_at"))
    per_ticket = events.groupBy(F.col("ticket_id").alias("__tid")).agg(
        F.max_by("resolved", F.struct("changed_at", "event_id")).alias("resolved"),
        F.max(F.col("before") & ~F.col("resolved")).alias("reopened"),
        (F.max(run_start) - F.min("changed_at")).alias("__time"))
    seconds = F.col("__time").cast("interval second").cast("decimal(18,6)").cast("double")
    tickets = fact_support_tickets.select(
        "ticket_id", normalise_to_domain("support_channel", SUPPORT_CHANNELS).alias("support_channel"),
        normalise_to_domain("contact_reason", CONTACT_REASONS).alias("contact_reason"))
    t = tickets.join(per_ticket, F.col("ticket_id") == F.col("__tid"), "left").withColumn(
        "hours", F.when(F.col("resolved"), seconds / 3600))
    keys = ["support_channel", "contact_reason"]
    sums = t.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tickets"), F.count(F.when(F.col("resolved"), 1)).alias("resolved"),
        F.count(F.when(F.col("reopened"), 1)).alias("reopened"), F.avg("hours").alias("mean_hours"))
    medians = exact_medians(t.filter("hours is not null"), keys, "hours", width=1.0).toDF("__c", "__r", "median_hours")
    return (sums.join(medians, F.col("support_channel").eqNullSafe(F.col("__c"))
                      & F.col("contact_reason").eqNullSafe(F.col("__r")), "left")
            .select(*keys, "tickets", "resolved", "reopened", "mean_hours", "median_hours"))
