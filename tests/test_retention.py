"""Month counting and the retention curve on hand-built customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from telmart.functions.columns import whole_months_until
from telmart.operators.analytics import retention_by_signup_cohort


def test_whole_months_until_clamps_to_month_end(spark):
    rows = [(dt.date(2024, 1, 31), dt.date(2024, 2, 29), 1, 0),
            (dt.date(2024, 1, 31), dt.date(2024, 2, 28), 0, 0),
            (dt.date(2024, 2, 29), dt.date(2025, 2, 28), 12, 11),
            (dt.date(2024, 3, 15), dt.date(2024, 3, 15), 0, -1),
            (dt.date(2024, 3, 15), dt.date(2024, 3, 14), -1, -1)]
    df = spark.createDataFrame(rows, "s date, e date, plain int, strict int")
    got = df.select(whole_months_until("s", "e").alias("a"),
                    whole_months_until("s", "e", strict=True).alias("b"), "plain", "strict").collect()
    assert [(r.a, r.b) for r in got] == [(r.plain, r.strict) for r in got]


def test_retention_curve(spark):
    customers = spark.createDataFrame([
        (1, dt.date(2026, 3, 10), None),                 # active throughout
        (2, dt.date(2026, 3, 20), dt.date(2026, 5, 20)),  # cancels on its 2-month anniversary
        (3, dt.date(2026, 3, 5), dt.date(2026, 3, 5)),   # cancelled on its signup day
        (4, dt.date(2026, 3, 1), dt.date(2027, 1, 1)),   # cancellation scheduled after as_of
        (5, None, None),                                 # no signup date: left out
        (6, dt.date(2026, 8, 1), None),                  # signs up after as_of: left out
    ], "customer_id bigint, signup_date date, cancellation_date date")
    got = (retention_by_signup_cohort(customers, "2026-07-01")
           .orderBy("months_since_signup")
           .select("months_since_signup", "customers", "retained").collect())
    # Observed months: 1 -> 3, 2 -> 3, 3 -> 3, 4 -> 4; retained through: 1 -> 3, 2 -> 1, 3 -> never, 4 -> 4.
    assert [tuple(r) for r in got] == [(0, 4, 3), (1, 4, 3), (2, 4, 2), (3, 4, 2), (4, 1, 1)]
    assert retention_by_signup_cohort(customers, "2026-07-01").select(
        F.countDistinct("signup_month")).first()[0] == 1


def test_monthly_survival_by_hand(spark):
    from telmart.operators.analytics import monthly_survival
    customers = spark.createDataFrame([
        (1, dt.date(2026, 1, 1), None),                  # retained 6 of 6 months
        (2, dt.date(2026, 1, 1), dt.date(2026, 3, 15)),  # leaves in month 3
        (3, dt.date(2026, 4, 1), None),                  # observed 3 months
        (4, dt.date(2026, 1, 1), dt.date(2026, 1, 1)),   # cancelled on signup day: never at risk
    ], "customer_id bigint, signup_date date, cancellation_date date")
    got = {r.k: (round(r.survival, 9), round(r.remaining, 9))
           for r in monthly_survival(customers, "2026-07-01").collect()}
    two_thirds = round(2 / 3, 9)
    # Month 3: three at risk, one leaves; later months only customer 1 is at risk.
    assert got == {0: (1.0, round(1 + 1 + 4 * 2 / 3, 9)),
                   1: (1.0, round(1 + 4 * 2 / 3, 9)), 2: (1.0, round(4 * 2 / 3, 9)),
                   3: (two_thirds, round(3 * 2 / 3, 9)), 4: (two_thirds, round(2 * 2 / 3, 9)),
                   5: (two_thirds, two_thirds), 6: (two_thirds, 0.0)}


def test_subscriber_base_by_hand(spark):
    from telmart.operators.analytics import subscriber_base_by_month
    customers = spark.createDataFrame([
        (1, dt.date(2026, 4, 10), None),                  # joins in April, stays
        (2, dt.date(2026, 4, 20), dt.date(2026, 5, 31)),  # leaves in May
        (3, dt.date(2026, 5, 1), dt.date(2026, 7, 1)),    # leaves on as_of: counted in July
        (4, dt.date(2026, 6, 1), dt.date(2026, 9, 1)),    # cancellation scheduled after as_of
        (5, dt.date(2026, 6, 5), dt.date(2026, 6, 1)),    # cancelled before signing up: left out
        (6, None, None),                                  # no signup date: left out
    ], "customer_id bigint, signup_date date, cancellation_date date")
    got = [(r.month, r.opening_subscribers, r.new_subscribers, r.cancellations, r.closing_subscribers)
           for r in subscriber_base_by_month(customers, "2026-07-01").orderBy("month").collect()]
    assert got == [(dt.date(2026, 4, 1), 0, 2, 0, 2), (dt.date(2026, 5, 1), 2, 1, 1, 2),
                   (dt.date(2026, 6, 1), 2, 1, 0, 3), (dt.date(2026, 7, 1), 3, 0, 1, 2)]
