"""The receivables account on hand-built invoices."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from telmart.operators.analytics import exact_medians, receivables_rollforward


def test_balances_follow_charges_and_collections(spark):
    rows = [(20240110, 20240301, 100.0, 100.0),  # paid two months later
            (20240120, None, 50.0, 20.0),        # paid without a date: collected when due
            (20240415, 20240112, 30.0, 30.0),    # paid early, due after the last day
            (20240305, None, -10.0, 0.0)]        # credit note
    current = spark.createDataFrame(rows, "due_date_id int, payment_date_id int, total_amount double, paid_amount double")
    got = sorted(tuple(r) for r in receivables_rollforward(current, dt.date(2024, 4, 1)).collect())
    money = [(dt.date(2024, m, 1), *map(Decimal, amounts)) for m, *amounts in
             [(1, 0, 150, 50, 100), (2, 100, 0, 0, 100), (3, 100, -10, 100, -10), (4, -10, 0, 0, -10)]]
    assert got == money
    assert receivables_rollforward(current.filter("false"), dt.date(2024, 4, 1)).count() == 0


def test_medians_are_exact(spark):
    values = {"a": [1.0, 9.5, 2.25], "b": [4.0, 1.0, 100.0, 7.0], None: [3.0], "c": [2.0] * 5 + [2.5] * 5}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double")
    assert {r.k: r.median for r in exact_medians(df, ["k"], "v", 1.0).collect()} == {"a": 2.25, "b": 5.5, None: 3.0, "c": 2.25}
