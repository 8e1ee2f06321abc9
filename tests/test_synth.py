"""Generators: declared shares within tolerance, ids and windows respected, repeatable."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from telmart.operators import synth
from telmart.operators.analytics import customer_active_window
from telmart.sources.raw import read_table

AS_OF = dt.date(2026, 7, 1)
N = 40_000


def _customers(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.01", "dim_customer")


def _window_share(customers):
    w = customer_active_window(customers, AS_OF)
    return w.filter("has_active_window").count() / w.count()


def test_billing_shares_windows_and_repeatability(spark, data_root):
    customers = _customers(spark, data_root)
    bills = synth.gen_billing(customers, N, 7, AS_OF)
    rows = bills.count()
    assert abs(rows - N * _window_share(customers)) <= 0.01 * N * _window_share(customers)
    paid = bills.filter(F.col("invoice_status") == "Paid").count() / rows
    assert abs(paid - 0.9) <= 0.01
    w = customer_active_window(customers, AS_OF)
    joined = bills.join(w, "customer_id").withColumn(
        "due", F.to_date(F.col("due_date_id").cast("string"), "yyyyMMdd"))
    assert joined.filter((F.col("due") < F.col("signup_date")) | (F.col("due") > F.col("window_end"))).count() == 0
    early = joined.filter(F.col("payment_date_id").isNotNull()).select(
        F.datediff("due", F.to_date(F.col("payment_date_id").cast("string"), "yyyyMMdd")).alias("d"))
    assert early.agg(F.min("d"), F.max("d")).first() == (0, 5)
    assert bills.groupBy("invoice_id").count().filter("count > 1").count() == 0
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = synth.gen_billing(customers, N, 7, AS_OF)
        assert again.exceptAll(bills).count() == 0 and bills.exceptAll(again).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_usage_measures_follow_category(spark, data_root):
    customers = _customers(spark, data_root)
    products = read_table(spark, f"{data_root}/sf0.01", "dim_product")
    usage = synth.gen_usage(customers, products, N, 7, AS_OF)
    j = usage.join(products, "product_id")
    bounds = {r.category: r for r in j.groupBy("category").agg(
        F.min("data_usage_gb").alias("lo"), F.max("data_usage_gb").alias("hi"),
        F.max("voice_minutes").alias("vm"), F.max("sms_count").alias("sms"), F.count("*").alias("n")).collect()}
    assert 1 <= bounds["Mobile"].lo and bounds["Mobile"].hi <= 50 and bounds["Mobile"].vm <= 1000
    assert 50 <= bounds["Broadband"].lo and bounds["Broadband"].hi <= 1000 and bounds["Broadband"].vm == 0
    assert bounds["TV"].hi == 0 and bounds["TV"].sms == 0
    total = usage.count()
    for r in usage.groupBy("product_id").count().collect():
        assert abs(r["count"] / total - 1 / products.count()) <= 0.01
    assert usage.filter(F.col("date_ref_id") % 100 != 1).count() == 0


def test_dispatch_and_ticket_shares(spark, data_root):
    customers = _customers(spark, data_root)
    campaigns = read_table(spark, f"{data_root}/sf0.01", "dim_campaign")
    msgs = synth.gen_campaign_dispatches(customers, campaigns, N, 7)
    total = msgs.count()
    assert abs(msgs.filter("clicked_link").count() / total - 0.5) <= 0.01
    assert msgs.agg(F.min("dispatch_id")).first()[0] >= 1001
    for r in msgs.groupBy("campaign_id").count().collect():
        assert abs(r["count"] / total - 1 / campaigns.count()) <= 0.01
    j = msgs.join(campaigns, "campaign_id").withColumn("d", F.to_date(F.col("date_id").cast("string"), "yyyyMMdd"))
    assert j.filter((F.col("d") < F.col("start_date")) | (F.col("d") > F.col("end_date"))).count() == 0
    tickets = synth.gen_support_tickets(customers, N, 7, AS_OF)
    n = tickets.count()
    for col, k in (("support_channel", 5), ("contact_reason", 6), ("ticket_status", 3)):
        for r in tickets.groupBy(col).count().collect():
            assert abs(r["count"] / n - 1 / k) <= 0.01, (col, r)


def test_movement_rules(spark, data_root):
    customers = _customers(spark, data_root)
    products = read_table(spark, f"{data_root}/sf0.01", "dim_product")
    campaigns = read_table(spark, f"{data_root}/sf0.01", "dim_campaign")
    m = synth.gen_movements(customers, products, campaigns, N, 7, AS_OF)
    assert m.filter((F.col("movement_type") == "New Customer") & F.col("previous_product_id").isNotNull()).count() == 0
    assert m.filter((F.col("movement_type") == "Cancellation")
                    & (F.col("new_product_id").isNotNull() | F.col("conversion_campaign_id").isNotNull())).count() == 0
    assert m.filter(F.col("movement_type").isin("Upgrade", "Downgrade", "Plan Migration")
                    & (F.col("previous_product_id") == F.col("new_product_id"))).count() == 0
    fees = products.select("product_id", "monthly_fee")
    check = m.join(fees.withColumnRenamed("product_id", "new_product_id"), "new_product_id")
    assert check.filter(F.col("new_value") != F.col("monthly_fee")).count() == 0
    with_disc = m.filter(F.col("applied_discount") > 0)
    ratio = with_disc.select((F.col("applied_discount") / F.col("new_value")).alias("r"))
    lo, hi = ratio.agg(F.min("r"), F.max("r")).first()
    assert 0.049 <= lo and hi <= 0.201
    share = with_disc.count() / m.filter(F.col("new_value") > 0).count()
    assert abs(share - 0.25) <= 0.01
    total = m.count()
    for r in m.groupBy("movement_type").count().collect():
        assert abs(r["count"] / total - 0.2) <= 0.01
    attributed = m.filter(F.col("conversion_campaign_id").isNotNull()).join(
        campaigns.withColumnRenamed("campaign_id", "conversion_campaign_id"), "conversion_campaign_id")
    d = F.to_date(F.col("date_id").cast("string"), "yyyyMMdd")
    assert attributed.filter((d < F.col("start_date")) | (d > F.col("end_date"))).count() == 0


def test_customers_and_campaigns(spark):
    customers = synth.gen_customers(spark, N, 7, AS_OF)
    assert customers.count() == N
    assert customers.agg(F.min("customer_id"), F.max("customer_id")).first() == (1, N)
    age = F.datediff(F.lit(AS_OF), F.col("birth_date")) / 365.25
    lo, hi = customers.agg(F.min(age), F.max(age)).first()
    assert 17.9 <= lo and hi <= 80.1
    assert customers.filter(F.col("signup_date") > F.lit(AS_OF)).count() == 0
    assert customers.filter(F.col("signup_date") < F.date_add("birth_date", 6570)).count() == 0
    cancelled = customers.filter(F.col("cancellation_date").isNotNull())
    assert abs(cancelled.count() / N - 0.15) <= 0.01
    assert cancelled.filter((F.col("cancellation_date") < F.col("signup_date"))
                            | (F.col("cancellation_date") > F.lit(AS_OF))).count() == 0
    assert customers.agg(F.min("credit_score"), F.max("credit_score")).first() == (300, 850)
    assert customers.filter(~F.col("ssn").rlike(r"^9\d\d-\d\d-\d\d\d\d$")).count() == 0
    camps = synth.gen_campaigns(spark, 7, 7, AS_OF)
    rows = camps.collect()
    assert [r.campaign_id for r in sorted(rows, key=lambda r: r.campaign_id)] == list(range(50, 57))
    for r in rows:
        assert 15 <= (r.end_date - r.start_date).days <= 60
        assert 0 <= (AS_OF - r.start_date).days <= 3 * 365
