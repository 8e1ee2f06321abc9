"""Synthetic raw tables at any size, generated as Spark jobs.

Every random draw is a hash of ``(seed, purpose, row id)`` turned into a
uniform number in [0, 1).  A row's values therefore depend only on the seed
and its id, never on partitioning or task order, so the same parameters give
the same rows on any cluster.

Candidates are ``spark.range(1, n + 1)``; "picking" a customer uniformly means
drawing an index in ``[0, N)`` and joining it to a dense 0-based index of the
customer table.  That index is built without a single-task window: the table
is range-partitioned and sorted by id, each partition's size is counted, and
the running offsets (one row per partition) are broadcast back.  Small
catalogs (plans, campaigns) are indexed with a window and broadcast after a
size check.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telmart.functions.columns import as_date_literal, date_to_key, has_active_window, window_end
from telmart.operators.enrich import attribute_campaign, lookup_plan_fees
from telmart.operators.joins import sized_broadcast
from telmart.sources.schemas import (ACQUISITION_CHANNELS, CONTACT_REASONS, DISPATCH_CHANNELS,
                                     INCOME_BRACKETS, MARITAL_STATUSES, MOVEMENT_TYPES,
                                     PAYMENT_METHODS, RAW_SCHEMAS, SUPPORT_CHANNELS,
                                     TICKET_STATUSES)
from telmart.session import materialised

_TWO_53 = float(1 << 53)


def uniform(seed: int, salt: str, row_id: Column | str = "id") -> Column:
    """A uniform number in [0, 1) determined by seed, purpose and row id."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), rid)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_TWO_53)


def uniform_int(seed: int, salt: str, lo: Column | int, hi: Column | int,
                row_id: Column | str = "id") -> Column:
    """A uniform whole number in ``[lo, hi]`` (both included)."""
    lo_c = F.lit(lo) if isinstance(lo, int) else lo
    hi_c = F.lit(hi) if isinstance(hi, int) else hi
    return (lo_c + F.floor(uniform(seed, salt, row_id) * (hi_c - lo_c + 1))).cast("long")


def uniform_money(seed: int, salt: str, lo: float, hi: float, row_id: Column | str = "id") -> Column:
    """A uniform amount in ``[lo, hi]`` with 2 decimal places."""
    cents = uniform_int(seed, salt, int(round(lo * 100)), int(round(hi * 100)), row_id)
    return (cents.cast("decimal(18,0)") / 100).cast("decimal(12,2)").cast("double")


def uniform_day(seed: int, salt: str, start: Column, end: Column,
                row_id: Column | str = "id") -> Column:
    """A uniform day in ``[start, end]`` (both included)."""
    span = F.datediff(end, start)
    return F.date_add(start, uniform_int(seed, salt, F.lit(0), span, row_id).cast("int"))


def choice(seed: int, salt: str, values: tuple[str, ...], row_id: Column | str = "id") -> Column:
    """A uniform choice among ``values``."""
    idx = uniform_int(seed, salt, 1, len(values), row_id).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


# ---------------------------------------------------------------- indexing

def dense_index(df: DataFrame, order_col: str, index_col: str = "__idx") -> DataFrame:
    """Add a 0-based dense index in ``order_col`` order, without a single-task window.

    The ranged and sorted table is checkpointed (into the session's
    checkpoint folder) so that the partition counts and the rows they index
    come from the same materialised data.
    """
    spark = df.sparkSession
    n_parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = (df.repartitionByRange(n_parts, order_col).sortWithinPartitions(order_col)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id()))
    ranged = materialised(ranged)
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    offsets = counts.select(
        "__pid", "__first",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__off"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    joined = ranged.join(F.broadcast(offsets), "__pid")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.coalesce(F.col("__off"), F.lit(0)) + F.col("__mid") - F.col("__first")).alias(index_col))


def catalog_index(df: DataFrame, order_col: str, index_col: str = "__idx") -> DataFrame:
    """Dense 0-based index of a small catalog (broadcast after a size check)."""
    w = Window.orderBy(order_col)
    return sized_broadcast(df.withColumn(index_col, F.row_number().over(w) - 1))


def _pick(candidates: DataFrame, indexed: DataFrame, count: int, seed: int, salt: str,
          prefix: str, index_col: str = "__idx") -> DataFrame:
    """Join a uniformly drawn row of ``indexed`` (with columns renamed by ``prefix``)."""
    draw = f"__draw_{salt}"
    cands = candidates.withColumn(draw, F.floor(uniform(seed, salt) * F.lit(count)).cast("long"))
    side = indexed.select(F.col(index_col).alias(f"__i_{salt}"),
                          *[F.col(c).alias(prefix + c) for c in indexed.columns if c != index_col])
    return cands.join(side, cands[draw] == side[f"__i_{salt}"], "inner").drop(draw, f"__i_{salt}")


def _customer_windows(dim_customer: DataFrame, as_of: _dt.date | str) -> DataFrame:
    return dim_customer.select(
        "customer_id", "signup_date",
        window_end("cancellation_date", as_of).alias("window_end"),
        has_active_window("signup_date", "cancellation_date", as_of).alias("active"))


def _indexed_customers(dim_customer: DataFrame, as_of: _dt.date | str) -> tuple[DataFrame, int]:
    windows = _customer_windows(dim_customer, as_of)
    indexed = dense_index(windows, "customer_id")
    return indexed, indexed.count()


def _schema_order(df: DataFrame, table: str) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[table].fields])


# ---------------------------------------------------------------- dimensions

def gen_customers(spark: SparkSession, n: int, seed: int, as_of: _dt.date | str) -> DataFrame:
    """``n`` customers with ids from 1.

    Age 18-80 at ``as_of``; signup between the 18th birthday (at most
    ``as_of``) and ``as_of``; 15% cancel between signup and ``as_of``; credit
    score 300-850; categorical columns uniform over their domains.
    """
    today = as_date_literal(as_of)
    base = spark.range(1, n + 1)
    age_days = uniform_int(seed, "age_days", 18 * 365, 80 * 365)
    birth = F.date_sub(today, age_days.cast("int"))
    c = base.select(
        F.col("id").alias("customer_id"),
        F.format_string("9%02d-%02d-%04d", uniform_int(seed, "ssn1", 0, 99),
                        uniform_int(seed, "ssn2", 0, 99), uniform_int(seed, "ssn3", 0, 9999)).alias("ssn"),
        F.format_string("Customer %d", F.col("id")).alias("name"),
        birth.alias("birth_date"),
        choice(seed, "marital", MARITAL_STATUSES).alias("marital_status"),
        choice(seed, "income", INCOME_BRACKETS).alias("income_bracket"),
        F.col("id").alias("__id"))
    c = c.withColumn("signup_date", uniform_day(seed, "signup", F.least(F.date_add("birth_date", 6570), today),
                                                today, "__id"))
    c = c.select(
        "*",
        F.format_string("City %d", uniform_int(seed, "city", 1, 500, "__id")).alias("city"),
        F.format_string("S%02d", uniform_int(seed, "state", 1, 27, "__id")).alias("state"),
        choice(seed, "pay", PAYMENT_METHODS, "__id").alias("payment_method"),
        choice(seed, "acq", ACQUISITION_CHANNELS, "__id").alias("acquisition_channel"),
        uniform_int(seed, "score", 300, 850, "__id").cast("int").alias("credit_score"),
        F.when(uniform(seed, "cancels", "__id") < 0.15,
               uniform_day(seed, "cancel_day", F.col("signup_date"), today, "__id"))
        .alias("cancellation_date"))
    return _schema_order(c, "dim_customer")


def gen_campaigns(spark: SparkSession, n: int, seed: int, as_of: _dt.date | str) -> DataFrame:
    """``n`` campaigns with ids from 50, each 15-60 days long, started in the last 3 years."""
    today = as_date_literal(as_of)
    base = spark.range(50, 50 + n)
    start = F.date_sub(today, uniform_int(seed, "camp_start", 0, 3 * 365).cast("int"))
    c = base.select(
        F.col("id").alias("campaign_id"),
        F.format_string("Campaign %d %d", F.col("id"), uniform_int(seed, "camp_year", 2023, 2025))
        .alias("campaign_name"),
        choice(seed, "camp_channel", DISPATCH_CHANNELS).alias("dispatch_channel"),
        start.alias("start_date"),
        F.col("id").alias("__id"))
    c = c.withColumn("end_date", F.date_add("start_date", uniform_int(seed, "camp_len", 15, 60, "__id").cast("int")))
    return _schema_order(c, "dim_campaign")


# ---------------------------------------------------------------- facts

def gen_usage(dim_customer: DataFrame, dim_product: DataFrame, n: int, seed: int,
              as_of: _dt.date | str) -> DataFrame:
    """``n`` candidate monthly usage records; those of customers without a window are dropped."""
    spark = dim_customer.sparkSession
    customers, n_customers = _indexed_customers(dim_customer, as_of)
    products = catalog_index(dim_product.select("product_id", "category"), "product_id")
    n_products = products.count()
    cands = spark.range(1, n + 1)
    u = _pick(cands, customers, n_customers, seed, "usage_customer", "c_")
    u = _pick(u, products, n_products, seed, "usage_product", "p_")
    u = u.filter(F.col("c_active"))
    day = uniform_day(seed, "usage_day", F.col("c_signup_date"), F.col("c_window_end"))
    cat = F.col("p_category")
    mobile, broadband = cat == "Mobile", cat == "Broadband"
    out = u.select(
        F.col("id").alias("usage_id"),
        date_to_key(F.trunc(day, "month")).alias("date_ref_id"),
        F.col("c_customer_id").alias("customer_id"),
        F.col("p_product_id").alias("product_id"),
        F.when(mobile, uniform_money(seed, "gb_mobile", 1, 50))
        .when(broadband, uniform_money(seed, "gb_broadband", 50, 1000))
        .otherwise(F.lit(0.0)).alias("data_usage_gb"),
        F.when(mobile, uniform_int(seed, "minutes", 0, 1000)).otherwise(F.lit(0)).alias("voice_minutes"),
        F.when(mobile, uniform_int(seed, "sms", 0, 300)).otherwise(F.lit(0)).alias("sms_count"))
    return _schema_order(out, "fact_usage")


def gen_billing(dim_customer: DataFrame, n: int, seed: int, as_of: _dt.date | str) -> DataFrame:
    """``n`` candidate invoices: 90% paid 0-5 days early, the rest overdue or open."""
    spark = dim_customer.sparkSession
    customers, n_customers = _indexed_customers(dim_customer, as_of)
    b = _pick(spark.range(1, n + 1), customers, n_customers, seed, "bill_customer", "c_")
    b = b.filter(F.col("c_active"))
    b = b.withColumn("due", uniform_day(seed, "bill_due", F.col("c_signup_date"), F.col("c_window_end")))
    paid = uniform(seed, "bill_paid") < 0.9
    total = uniform_money(seed, "bill_total", 30, 450)
    out = b.select(
        F.col("id").alias("invoice_id"),
        F.col("c_customer_id").alias("customer_id"),
        date_to_key("due").alias("due_date_id"),
        F.when(paid, date_to_key(F.date_sub("due", uniform_int(seed, "bill_early", 0, 5).cast("int"))))
        .alias("payment_date_id"),
        total.alias("total_amount"),
        F.when(paid, total).otherwise(F.lit(0.0)).alias("paid_amount"),
        F.when(paid, F.lit("Paid"))
        .when(F.col("due") < as_date_literal(as_of), F.lit("Overdue"))
        .otherwise(F.lit("Open")).alias("invoice_status"))
    return _schema_order(out, "fact_billing")


def gen_support_tickets(dim_customer: DataFrame, n: int, seed: int, as_of: _dt.date | str) -> DataFrame:
    """``n`` candidate tickets opened within the customer's active window."""
    spark = dim_customer.sparkSession
    customers, n_customers = _indexed_customers(dim_customer, as_of)
    t = _pick(spark.range(1, n + 1), customers, n_customers, seed, "ticket_customer", "c_")
    t = t.filter(F.col("c_active"))
    out = t.select(
        F.col("id").alias("ticket_id"),
        F.col("c_customer_id").alias("customer_id"),
        date_to_key(uniform_day(seed, "ticket_day", F.col("c_signup_date"), F.col("c_window_end")))
        .alias("open_date_id"),
        choice(seed, "ticket_channel", SUPPORT_CHANNELS).alias("support_channel"),
        choice(seed, "ticket_reason", CONTACT_REASONS).alias("contact_reason"),
        choice(seed, "ticket_status", TICKET_STATUSES).alias("ticket_status"))
    return _schema_order(out, "fact_support_tickets")


def gen_campaign_dispatches(dim_customer: DataFrame, dim_campaign: DataFrame, n: int,
                            seed: int) -> DataFrame:
    """``n`` candidate messages dated within the campaign's run, half clicked.

    The customer's active window is not checked; campaigns that end before
    they start drop their candidates.
    """
    spark = dim_customer.sparkSession
    customers = dense_index(dim_customer.select("customer_id"), "customer_id")
    n_customers = customers.count()
    campaigns = catalog_index(dim_campaign.select("campaign_id", "start_date", "end_date"), "campaign_id")
    n_campaigns = campaigns.count()
    d = _pick(spark.range(1, n + 1), customers, n_customers, seed, "msg_customer", "c_")
    d = _pick(d, campaigns, n_campaigns, seed, "msg_campaign", "k_")
    d = d.filter(F.col("k_end_date") >= F.col("k_start_date"))
    out = d.select(
        (F.col("id") + 1000).alias("dispatch_id"),
        date_to_key(uniform_day(seed, "msg_day", F.col("k_start_date"), F.col("k_end_date"))).alias("date_id"),
        F.col("k_campaign_id").alias("campaign_id"),
        F.col("c_customer_id").alias("customer_id"),
        (uniform(seed, "msg_click") < 0.5).alias("clicked_link"))
    return _schema_order(out, "fact_campaign_dispatch")


def gen_movements(dim_customer: DataFrame, dim_product: DataFrame, dim_campaign: DataFrame,
                  n: int, seed: int, as_of: _dt.date | str) -> DataFrame:
    """``n`` candidate plan changes of five uniform types.

    New Customer: new plan only, 40% get a candidate campaign.  Cancellation:
    previous plan only, no campaign.  Upgrade, Downgrade, Plan Migration: two
    distinct plans, 30% get a candidate.  Values are the plans' fees; a
    candidate campaign survives only if the change falls within its run; with
    a positive new fee, 25% get a 5-20% discount.
    """
    spark = dim_customer.sparkSession
    customers, n_customers = _indexed_customers(dim_customer, as_of)
    products = catalog_index(dim_product.select("product_id"), "product_id")
    n_products = products.count()
    campaigns = catalog_index(dim_campaign.select("campaign_id"), "campaign_id")
    n_campaigns = campaigns.count()

    m = _pick(spark.range(1, n + 1), customers, n_customers, seed, "mv_customer", "c_")
    m = m.filter(F.col("c_active"))
    mtype = choice(seed, "mv_type", MOVEMENT_TYPES)
    m = m.select("*", mtype.alias("movement_type"),
                 F.floor(uniform(seed, "mv_first") * n_products).cast("long").alias("__a"),
                 # The second plan differs from the first: shift by 1..count-1.
                 F.floor(uniform(seed, "mv_second") * max(n_products - 1, 1)).cast("long").alias("__b"),
                 F.floor(uniform(seed, "mv_campaign") * n_campaigns).cast("long").alias("__k"))
    m = m.withColumn("__b", F.pmod(F.col("__a") + 1 + F.col("__b"), F.lit(max(n_products, 1))))
    pa = products.select(F.col("__idx").alias("__ia"), F.col("product_id").alias("__pa"))
    pb = products.select(F.col("__idx").alias("__ib"), F.col("product_id").alias("__pb"))
    kc = campaigns.select(F.col("__idx").alias("__ik"), F.col("campaign_id").alias("__cand"))
    m = (m.join(pa, m["__a"] == pa["__ia"], "left").join(pb, m["__b"] == pb["__ib"], "left")
         .join(kc, m["__k"] == kc["__ik"], "left"))
    t = F.col("movement_type")
    is_new, is_cancel = t == "New Customer", t == "Cancellation"
    gets_candidate = (F.when(is_new, uniform(seed, "mv_has_cand") < 0.4)
                      .when(is_cancel, F.lit(False))
                      .otherwise(uniform(seed, "mv_has_cand") < 0.3))
    raw = m.select(
        F.col("id").alias("movement_id"),
        date_to_key(uniform_day(seed, "mv_day", F.col("c_signup_date"), F.col("c_window_end"))).alias("date_id"),
        F.col("c_customer_id").alias("customer_id"),
        t.alias("movement_type"),
        F.when(is_new, F.lit(None)).otherwise(F.col("__pa")).cast("long").alias("previous_product_id"),
        F.when(is_cancel, F.lit(None)).when(is_new, F.col("__pa")).otherwise(F.col("__pb"))
        .cast("long").alias("new_product_id"),
        F.when(gets_candidate, F.col("__cand")).cast("long").alias("conversion_campaign_id"),
        F.lit(0.0).alias("previous_value"), F.lit(0.0).alias("new_value"),
        F.lit(0.0).alias("applied_discount"))
    priced = lookup_plan_fees(raw, dim_product)
    attributed = attribute_campaign(priced, dim_campaign)
    rate = uniform_int(seed, "mv_disc_rate", 5, 20, "movement_id").cast("double") / 100
    discounted = (F.col("new_value") > 0) & (uniform(seed, "mv_disc", "movement_id") < 0.25)
    out = attributed.withColumn(
        "applied_discount",
        F.when(discounted, F.round(F.col("new_value") * rate, 2)).otherwise(F.lit(0.0)))
    return _schema_order(out, "fact_movement")
