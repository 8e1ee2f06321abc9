"""Collection recovery per due month: DuckDB over the file's row order, and hand-built versions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from telmart import jobs

from tests.helpers import assert_same_rows, duck

RECOVERY = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY file_row_number) AS first_rn,
         row_number() OVER (PARTITION BY invoice_id ORDER BY file_row_number DESC) AS last_rn
  FROM read_parquet('{billing}', file_row_number = true)
), o AS (
  SELECT l.* FROM v l JOIN v f ON l.invoice_id = f.invoice_id AND f.first_rn = 1 AND l.last_rn = 1
  WHERE f.invoice_status = 'Overdue'
), c AS (
  SELECT date_trunc('month', strptime(cast(due_date_id AS varchar), '%Y%m%d'))::date AS month,
         invoice_status = 'Paid' AS rec,
         cast(total_amount AS decimal(10,2)) AS total, cast(paid_amount AS decimal(10,2)) AS paid,
         strptime(cast(payment_date_id AS varchar), '%Y%m%d')::date
           - strptime(cast(due_date_id AS varchar), '%Y%m%d')::date AS days
  FROM o
)
SELECT month, count(*) AS overdue_invoices, cast(sum(total) AS decimal(38,2)) AS overdue_amount,
       count(*) FILTER (WHERE rec) AS recovered_invoices,
       cast(coalesce(sum(paid) FILTER (WHERE rec), 0) AS decimal(38,2)) AS recovered_amount,
       count(*) FILTER (WHERE rec) / count(*) AS recovery_rate,
       avg(days) FILTER (WHERE rec) AS avg_days_to_recover
FROM c GROUP BY month
"""


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_collection_recovery_matches_file_order(spark, data_root, sample):
    data_dir = f"{data_root}/{sample}"
    expected = duck(data_dir).execute(RECOVERY.format(billing=f"{data_dir}/fact_billing.parquet"))
    df = jobs.collection_recovery_by_month(spark, data_dir)
    assert df.columns == [d[0] for d in expected.description]
    rows = expected.fetchall()
    assert sum(r[3] for r in rows) > 0
    assert_same_rows(df.collect(), rows, sample)


def test_collection_recovery_by_hand(spark):
    from telmart.operators.analytics import collection_recovery_by_month
    cols = ("invoice_id bigint, customer_id bigint, due_date_id int, payment_date_id int, "
            "total_amount double, paid_amount double, invoice_status string, seq int")
    versions = spark.createDataFrame([
        (1, 10, 20260105, None, 100.0, 0.0, "Overdue", 1),
        (1, 10, 20260105, 20260115, 100.0, 100.0, "Paid", 5),      # recovered after 10 days
        (2, 11, 20260110, None, 50.0, 0.0, "Overdue", 2),
        (2, 11, 20260110, None, 50.0, 0.0, "Overdue", 6),          # identical repeat: still overdue
        (3, 12, 20260120, 20260118, 80.0, 80.0, "Paid", 3),
        (3, 12, 20260120, None, 80.0, 0.0, "Overdue", 7),          # first seen paid: not counted
        (4, 13, 20260201, None, 30.0, 0.0, "Overdue", 4),
        (4, 13, 20260201, 20260204, 30.0, 30.0, "Paid", 8),        # recovered after 3 days
    ], cols)
    got = {r.month: tuple(r)[1:] for r in collection_recovery_by_month(versions, "seq").collect()}
    jan, feb = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    assert got[jan] == (2, Decimal("150.00"), 1, Decimal("100.00"), 0.5, 10.0)
    assert got[feb] == (1, Decimal("30.00"), 1, Decimal("30.00"), 1.0, 3.0)
    assert set(got) == {jan, feb}
