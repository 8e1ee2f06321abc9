"""Edge cases of the column functions, calendar, joins and marts on small built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from telmart.functions import columns as C
from telmart.operators import enrich, staging

AS_OF = dt.date(2024, 3, 15)
D = dt.date


def _one(spark, expr, schema="x string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


def test_payment_status_days_past_due_and_days_to_pay(spark):
    rows = [
        ("Paid", 20240301, 20240304, "Paid Late", 3, 3),
        ("Paid", 20240301, 20240301, "Paid On Time", 0, 0),
        ("Paid", 20240301, 20240228, "Paid in Advance", -2, -2),
        ("Paid", 20240315, 20240314, "Paid in Advance", -1, None),
        ("Paid", 20240318, 20240314, "Paid in Advance", -4, None),
        ("Paid", 20240301, None, "Other", 14, None),
        ("Overdue", 20240314, None, "Overdue", 1, None),
        ("Pending", 20240315, None, "Due Today", 0, None),
        ("Overdue", 20240316, None, "Open", -1, None),
        ("Open", 20240315, None, "Other", 0, None),
        ("paid", 20240301, 20240301, "Other", 0, 0),
    ]
    df = spark.createDataFrame(
        [(i, 1, r[1], r[2], 100.0, 100.0, r[0]) for i, r in enumerate(rows)],
        "invoice_id long, customer_id long, due_date_id int, payment_date_id int, "
        "total_amount double, paid_amount double, invoice_status string")
    customers = spark.createDataFrame([], "customer_id long, ssn string, name string, birth_date date, "
                                          "marital_status string, income_bracket string, signup_date date, "
                                          "city string, state string, payment_method string, "
                                          "acquisition_channel string, credit_score int, cancellation_date date")
    ib = enrich.int_billing(staging.stg_billing(df), staging.stg_customers(customers))
    out = enrich.with_days_to_pay(ib, AS_OF).select(
        "invoice_id",
        C.payment_status("invoice_status", "payment_date_id", "due_date_id", AS_OF).alias("ps"),
        C.days_past_due("payment_date_id", "due_date_id", AS_OF).alias("dpd"),
        "days_to_pay", C.score_range("credit_score").alias("band"), "payment_method")
    got = {r.invoice_id: r for r in out.collect()}
    for i, r in enumerate(rows):
        assert (got[i].ps, got[i].dpd, got[i].days_to_pay) == (r[3], r[4], r[5]), r
        assert got[i].band == "901-1000" and got[i].payment_method is None


def test_key_decoding_and_money(spark):
    assert _one(spark, C.key_to_date(F.col("x")), value="20240229") == D(2024, 2, 29)
    assert _one(spark, C.key_to_date(F.col("x")), value=None) is None
    with pytest.raises((Py4JJavaError, PySparkException)):
        _one(spark, C.key_to_date(F.col("x")), value="20240230")
    assert _one(spark, C.to_money(F.col("x")), "x double", 1.005) == Decimal("1.01")
    with pytest.raises((Py4JJavaError, PySparkException)):
        _one(spark, C.to_money(F.col("x")), "x double", 100000000.0)
    for v, want in ((12.49, 12), (12.50, 13), (-12.50, -13)):
        assert _one(spark, C.round_to_int(C.to_money(F.col("x"))), "x double", v) == want
    assert _one(spark, C.date_to_key(F.col("x")), "x date", D(2024, 3, 15)) == 20240315


def test_age_status_band_hash_and_window(spark):
    assert _one(spark, C.age_years(F.col("x"), D(2023, 2, 28)), "x date", D(2000, 2, 29)) == 22
    assert _one(spark, C.age_years(F.col("x"), D(2023, 3, 1)), "x date", D(2000, 2, 29)) == 23
    assert _one(spark, C.customer_status(F.col("x")), "x date", None) == "Active"
    assert _one(spark, C.customer_status(F.col("x")), "x date", D(2099, 1, 1)) == "Cancelled"
    for v, band in ((0, "0-300"), (300, "0-300"), (301, "301-600"), (600, "301-600"),
                    (601, "601-900"), (900, "601-900"), (901, "901-1000"), (1500, "901-1000"),
                    (-1, "901-1000"), (None, "901-1000")):
        assert _one(spark, C.score_range(F.col("x")), "x int", v) == band
    assert _one(spark, C.surrogate_key(F.col("x")), "x long", 1) == "c4ca4238a0b923820dcc509a6f75849b"
    same_day = spark.createDataFrame([(D(2020, 1, 1), D(2020, 1, 1))], "s date, c date")
    assert same_day.select(C.has_active_window("s", "c", AS_OF)).first()[0] is False


def test_campaign_attribution_boundaries(spark):
    moves = spark.createDataFrame(
        [(1, 20240301, 50), (2, 20240310, 50), (3, 20240311, 50), (4, 20240305, None), (5, 20240305, 99)],
        "movement_id long, date_id int, conversion_campaign_id long")
    camps = spark.createDataFrame([(50, D(2024, 3, 1), D(2024, 3, 10))],
                                  "campaign_id long, start_date date, end_date date")
    got = {r.movement_id: r.conversion_campaign_id
           for r in enrich.attribute_campaign(moves, camps).collect()}
    assert got == {1: 50, 2: 50, 3: None, 4: None, 5: None}


def test_normalised_spelling(spark):
    df = spark.createDataFrame([("  social MEDIA ",), ("app",), ("Fax",), (None,)], "x string")
    got = [r[0] for r in df.select(C.normalise_to_domain("x", ("App", "Social Media"))).collect()]
    assert got == ["Social Media", "App", "Fax", None]
