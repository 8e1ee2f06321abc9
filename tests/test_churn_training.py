"""The churn training set against one plain lookup per customer, quarter and feature."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from telmart import jobs
from telmart.operators import churn_training, joins

from tests.helpers import assert_same_rows, duck

PLAIN = """
WITH quarters AS (SELECT unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2026-04-01', INTERVAL 3 MONTH))::date AS s),
u AS (SELECT DISTINCT ON (usage_id) customer_id, strptime(date_ref_id::varchar, '%Y%m%d')::date AS d, data_usage_gb::decimal(18,2) AS gb FROM fact_usage),
t AS (SELECT customer_id, strptime(open_date_id::varchar, '%Y%m%d')::date AS d FROM fact_support_tickets),
m AS (SELECT customer_id, strptime(date_id::varchar, '%Y%m%d')::date AS d FROM fact_movement),
i AS (SELECT customer_id, strptime(due_date_id::varchar, '%Y%m%d')::date AS d, strptime(payment_date_id::varchar, '%Y%m%d')::date AS paid_on,
             total_amount, paid_amount FROM current_invoices)
SELECT c.customer_id, s, s - signup_date,
  (SELECT payment_method FROM history h WHERE h.customer_id = c.customer_id AND valid_from <= s AND coalesce(valid_to, s) >= s),
  (SELECT credit_score FROM history h WHERE h.customer_id = c.customer_id AND valid_from <= s AND coalesce(valid_to, s) >= s),
  coalesce((SELECT sum(gb) FROM u WHERE u.customer_id = c.customer_id AND d < s AND d >= s - INTERVAL 12 MONTH), 0)::decimal(38,2),
  (SELECT count(*) FROM t WHERE t.customer_id = c.customer_id AND d < s AND d >= s - INTERVAL 12 MONTH),
  (SELECT count(*) FROM m WHERE m.customer_id = c.customer_id AND d < s AND d >= s - INTERVAL 12 MONTH),
  (SELECT count(*) FROM i WHERE i.customer_id = c.customer_id AND d < s AND d >= s - INTERVAL 12 MONTH
     AND total_amount > 0 AND (paid_amount < total_amount OR paid_on >= s)),
  coalesce(cancellation_date < s + INTERVAL 3 MONTH, false)
FROM dim_customer c, quarters WHERE signup_date <= s AND coalesce(cancellation_date, s) >= s
"""


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_features_equal_plain_lookups(spark, data_root, sample):
    data_dir = f"{data_root}/{sample}"
    con = duck(data_dir)
    con.register("current_invoices", jobs.current_invoices(spark, data_dir).toArrow())
    con.register("history", jobs.customer_history(spark, data_dir).toArrow())
    got = jobs.churn_training_set(spark, data_dir).collect()
    assert_same_rows(got, con.execute(PLAIN).fetchall(), sample)
    assert max(r.snapshot_date for r in got) == dt.date(2026, 4, 1)


def test_quarters_are_sorted_once_in_bounded_parts(spark, monkeypatch):
    """Null and repeated keys keep their meaning when large tables are dealt into parts."""
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 4)
    day = dt.date
    customers = spark.createDataFrame(
        [(1, day(2023, 1, 1), None), (2, day(2024, 5, 5), day(2024, 8, 1)), (2, day(2024, 5, 5), day(2024, 8, 1)),
         (None, day(2024, 1, 1), None), (3, None, None)], "customer_id long, signup_date date, cancellation_date date")
    history = spark.createDataFrame([(1, day(2024, 2, 1), None, "Bank Slip", 500)],
                                    "customer_id long, valid_from date, valid_to date, payment_method string, credit_score int")
    usage = spark.createDataFrame(
        [(10, 1, 20230101, 1.5), (10, 1, 20230101, 1.5), (11, 1, 20231231, 2.0), (12, None, 20240101, 9.0), (13, 2, 20240506, None), (14, 1, None, 9.0)],
        "usage_id long, customer_id long, date_ref_id int, data_usage_gb double")
    tickets = spark.createDataFrame([(1, 20240101), (1, 20240101), (None, 20240101), (2, 20240630)], "customer_id long, open_date_id int")
    changes = spark.createDataFrame([(1, 20230331)], "customer_id long, date_id int")
    invoices = spark.createDataFrame(
        [(1, 20230215, 20230701, 5.0, 5.0), (1, 20230215, 20230216, 5.0, 5.0), (1, 20240115, None, 5.0, 0.0), (1, 20240115, None, 5.0, None),
         (None, 20240115, None, 5.0, 0.0)],
        "customer_id long, due_date_id int, payment_date_id int, total_amount double, paid_amount double")
    found = churn_training.churn_training_set(customers, history, usage, tickets, changes, invoices, day(2024, 10, 1))
    rows = {(r.customer_id, r.snapshot_date): tuple(r)[3:9] for r in found.collect()}
    assert found.count() == 7 + 2 + 3
    assert [rows[1, day(y, m, 1)] for y, m in ((2023, 1), (2023, 4), (2023, 7), (2023, 10), (2024, 1), (2024, 4), (2024, 7))] == [
        (None, None, 0, 0, 0, 0), (None, None, Decimal("1.50"), 0, 1, 1), (None, None, Decimal("1.50"), 0, 1, 1), (None, None, Decimal("1.50"), 0, 1, 0),
        (None, None, Decimal("3.50"), 0, 1, 0), ("Bank Slip", 500, Decimal("2.00"), 2, 0, 1), ("Bank Slip", 500, Decimal("2.00"), 2, 0, 1)]
    assert rows[2, day(2024, 7, 1)] == (None, None, 0, 1, 0, 0)
    assert rows[None, day(2024, 4, 1)] == (None, None, 0, 0, 0, 0)
    # Only the history is joined: no feature brings a sort of all snapshots of its own.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
