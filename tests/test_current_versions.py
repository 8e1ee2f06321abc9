"""Reports over current invoice versions against DuckDB over the file's row order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from telmart import jobs

from tests.helpers import assert_same_rows, duck

# Current version of each invoice = its last row in file order; decoded and classified.
CURRENT = """
WITH cur AS (
  SELECT * EXCLUDE (rn, file_row_number) FROM (
    SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY file_row_number DESC) AS rn
    FROM read_parquet('{billing}', file_row_number = true)) WHERE rn = 1
), c AS (
  SELECT invoice_id, customer_id, invoice_status,
         strptime(cast(due_date_id AS varchar), '%Y%m%d')::date AS due,
         strptime(cast(payment_date_id AS varchar), '%Y%m%d')::date AS paid_on,
         cast(total_amount AS decimal(10,2)) AS total, cast(paid_amount AS decimal(10,2)) AS paid
  FROM cur
), k AS (
  -- Only overdue invoices matter to these reports.
  SELECT *, if(invoice_status IN ('Overdue', 'Pending') AND due < DATE '2026-07-01', 'Overdue', '') AS payment_status
  FROM c
)
"""

QUERIES = {
    "monthly_billing_summary": """
SELECT date_trunc('month', due)::date AS month, count(*) AS invoices,
       cast(sum(total) AS decimal(38,2)) AS billed, cast(sum(paid) AS decimal(38,2)) AS paid,
       cast(sum(total - paid) AS decimal(38,2)) AS outstanding,
       count(*) FILTER (WHERE payment_status = 'Overdue') AS overdue_invoices
FROM k GROUP BY 1""",
    "top_overdue_customers": """
SELECT cast(row_number() OVER (ORDER BY amt DESC, customer_id) AS integer) AS rank, customer_id,
       n AS overdue_invoices, amt AS overdue_amount
FROM (SELECT customer_id, count(*) AS n, cast(sum(total - paid) AS decimal(38,2)) AS amt
      FROM k WHERE payment_status = 'Overdue' AND customer_id IS NOT NULL GROUP BY 1)
QUALIFY rank <= 100""",
    "receivables_aging": """
SELECT d.payment_method,
       CASE WHEN DATE '2026-07-01' - due <= 30 THEN '1-30' WHEN DATE '2026-07-01' - due <= 60 THEN '31-60'
            WHEN DATE '2026-07-01' - due <= 90 THEN '61-90' WHEN DATE '2026-07-01' - due <= 180 THEN '91-180'
            ELSE '181+' END AS aging_bucket,
       count(*) AS invoices, cast(sum(total - paid) AS decimal(38,2)) AS outstanding
FROM k LEFT JOIN dim_customer d ON k.customer_id = d.customer_id
WHERE payment_status = 'Overdue' GROUP BY 1, 2""",
    "customer_payment_behaviour": """
SELECT customer_id, count(*) AS invoices,
       count(*) FILTER (WHERE invoice_status = 'Paid') AS paid_invoices,
       count(*) FILTER (WHERE payment_status = 'Overdue') AS overdue_invoices,
       avg(CASE WHEN due >= DATE '1900-01-01' AND due < DATE '2026-07-01'
                 AND paid_on >= DATE '1900-01-01' AND paid_on < DATE '2026-07-01'
                THEN paid_on - due END) AS avg_days_to_pay,
       cast(sum(paid) AS decimal(38,2)) AS total_paid,
       cast(sum(total - paid) AS decimal(38,2)) AS outstanding_amount,
       count(*) FILTER (WHERE invoice_status = 'Paid' AND paid_on <= due) / count(*) AS on_time_share,
       max(paid_on) AS last_payment_date,
       cast(DATE '2026-07-01' - max(paid_on) AS integer) AS days_since_last_payment
FROM k GROUP BY customer_id""",
    "revenue_by_plan_month": """
, mv AS (
  SELECT customer_id, date_id, movement_id, new_product_id FROM fact_movement
  WHERE customer_id IS NOT NULL AND date_id IS NOT NULL
), held AS (
  SELECT k.*, (SELECT arg_max_null(mv.new_product_id, mv.date_id * 100000000000 + mv.movement_id)
               FROM mv WHERE mv.customer_id = k.customer_id
                 AND mv.date_id <= year(k.due) * 10000 + month(k.due) * 100 + day(k.due)) AS product_id
  FROM k
)
SELECT date_trunc('month', due)::date AS month, h.product_id, p.product_name,
       p.category AS product_category, count(*) AS invoices, count(DISTINCT customer_id) AS customers,
       cast(sum(total) AS decimal(38,2)) AS billed, cast(sum(paid) AS decimal(38,2)) AS paid,
       cast(sum(total - paid) AS decimal(38,2)) AS outstanding
FROM held h LEFT JOIN dim_product p ON h.product_id = p.product_id
GROUP BY 1, 2, 3, 4""",
    "arpu_by_category_month": """
, mv AS (
  SELECT customer_id, date_id, movement_id, new_product_id FROM fact_movement
  WHERE customer_id IS NOT NULL AND date_id IS NOT NULL
), held AS (
  SELECT k.*, (SELECT arg_max_null(mv.new_product_id, mv.date_id * 100000000000 + mv.movement_id)
               FROM mv WHERE mv.customer_id = k.customer_id
                 AND mv.date_id <= year(k.due) * 10000 + month(k.due) * 100 + day(k.due)) AS product_id
  FROM k
), pc AS (
  SELECT date_trunc('month', due)::date AS month, p.category AS product_category, h.customer_id,
         count(*) AS invoices, sum(total) AS billed
  FROM held h LEFT JOIN dim_product p ON h.product_id = p.product_id
  GROUP BY 1, 2, 3
)
SELECT month, product_category, count(customer_id) AS customers, cast(sum(invoices) AS bigint) AS invoices,
       cast(sum(billed) AS decimal(38,2)) AS billed,
       CASE WHEN count(customer_id) > 0 THEN cast(sum(billed) FILTER (customer_id IS NOT NULL) AS double) / count(customer_id) END AS arpu
FROM pc GROUP BY 1, 2""",
    "customer_lifetime_value": """
, t AS (
  SELECT customer_id, cancellation_date,
    CASE WHEN signup_date IS NOT NULL AND signup_date <= DATE '2026-07-01' THEN
      date_diff('month', signup_date, DATE '2026-07-01')
      - CASE WHEN (signup_date + to_months(date_diff('month', signup_date, DATE '2026-07-01')))::date
                  > DATE '2026-07-01' THEN 1 ELSE 0 END END AS o,
    CASE WHEN cancellation_date IS NOT NULL THEN
      date_diff('month', signup_date, cancellation_date)
      - CASE WHEN (signup_date + to_months(date_diff('month', signup_date, cancellation_date)))::date
                  >= cancellation_date THEN 1 ELSE 0 END END AS c
  FROM dim_customer
), t2 AS (SELECT *, CASE WHEN c IS NULL THEN o ELSE least(o, c) END AS v FROM t),
pop AS (SELECT o, v FROM t2 WHERE o IS NOT NULL AND v >= 0),
grid AS (SELECT unnest(generate_series(0, (SELECT max(v) FROM pop))) AS k),
steps AS (
  SELECT g.k + 1 AS k,
         (SELECT count(*) FROM pop WHERE v >= g.k AND o >= g.k + 1) AS at_risk,
         (SELECT count(*) FROM pop WHERE v = g.k AND o >= g.k + 1) AS lft
  FROM grid g
), curve AS (
  SELECT g.k, product(CASE WHEN s.at_risk > 0 THEN 1 - s.lft / s.at_risk ELSE 1.0 END)
                OVER (ORDER BY g.k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS survival
  FROM grid g LEFT JOIN steps s ON g.k = s.k
), cr AS (
  SELECT k, survival, coalesce(sum(survival) OVER (ORDER BY k DESC ROWS BETWEEN UNBOUNDED PRECEDING
                                                   AND 1 PRECEDING), 0) AS remaining
  FROM curve
), lp AS (
  SELECT customer_id, arg_max_null(new_product_id, date_id * 100000000000 + movement_id) AS pid
  FROM fact_movement WHERE customer_id IS NOT NULL GROUP BY 1
), pd AS (SELECT customer_id, sum(paid) AS total_paid FROM k WHERE customer_id IS NOT NULL GROUP BY 1),
r AS (
  SELECT t2.customer_id, t2.o AS tenure_months,
         coalesce(t2.o IS NOT NULL AND (t2.cancellation_date IS NULL OR t2.cancellation_date > DATE '2026-07-01'),
                  false) AS active,
         cast(p.monthly_fee AS decimal(10,2)) AS current_monthly_fee,
         cast(coalesce(pd.total_paid, 0) AS decimal(38,2)) AS total_paid, cr.survival, cr.remaining
  FROM t2 LEFT JOIN cr ON t2.o = cr.k LEFT JOIN lp ON t2.customer_id = lp.customer_id
  LEFT JOIN dim_product p ON lp.pid = p.product_id LEFT JOIN pd ON t2.customer_id = pd.customer_id
), e AS (
  SELECT *, CASE WHEN NOT active THEN 0.0 WHEN survival > 0 THEN remaining / survival
                 WHEN tenure_months IS NOT NULL THEN 0.0 END AS expected_remaining_months
  FROM r
)
SELECT customer_id, tenure_months, active, current_monthly_fee, total_paid, expected_remaining_months,
       coalesce(cast(current_monthly_fee AS double), 0) * expected_remaining_months AS expected_future_revenue,
       cast(total_paid AS double) + coalesce(cast(current_monthly_fee AS double), 0) * expected_remaining_months
         AS lifetime_value
FROM e""",
    "revenue_leakage_by_month": """
, mv AS (
  SELECT customer_id, date_id, movement_id, new_product_id FROM fact_movement
  WHERE customer_id IS NOT NULL AND date_id IS NOT NULL
), held AS (
  SELECT k.*, (SELECT arg_max_null(mv.new_product_id, mv.date_id * 100000000000 + mv.movement_id)
               FROM mv WHERE mv.customer_id = k.customer_id
                 AND mv.date_id <= year(k.due) * 10000 + month(k.due) * 100 + day(k.due)) AS product_id
  FROM k
), cm AS (
  SELECT date_trunc('month', due)::date AS month, h.customer_id, h.product_id,
         sum(total) AS billed, cast(p.monthly_fee AS decimal(10,2)) AS fee
  FROM held h JOIN dim_product p ON h.product_id = p.product_id
  GROUP BY 1, 2, 3, 5
)
SELECT month, count(*) AS checked, count(*) FILTER (WHERE billed < fee) AS short,
       cast(coalesce(sum(fee - billed) FILTER (WHERE billed < fee), 0) AS decimal(38,2)) AS shortfall,
       count(*) FILTER (WHERE billed < fee) / count(*) AS short_share
FROM cm GROUP BY month""",
    "customer_profile": """
, mv AS (
  SELECT customer_id, arg_max_null(new_product_id, date_id * 100000000000 + movement_id) AS pid,
         max(date_id) AS last_date
  FROM fact_movement WHERE customer_id IS NOT NULL GROUP BY 1
), paid AS (SELECT customer_id, sum(paid) AS total_paid FROM k WHERE customer_id IS NOT NULL GROUP BY 1),
mu AS (
  SELECT customer_id, avg(gb) AS avg_gb FROM (
    SELECT customer_id, date_ref_id // 100 AS ym, sum(cast(data_usage_gb AS decimal(10,2))) AS gb
    FROM (SELECT DISTINCT * FROM fact_usage) GROUP BY 1, 2) GROUP BY 1
), t AS (SELECT customer_id, count(*) AS n FROM fact_support_tickets GROUP BY 1)
SELECT d.customer_id, mv.pid AS current_product_id, cast(p.monthly_fee AS decimal(10,2)) AS current_monthly_fee,
       strptime(cast(mv.last_date AS varchar), '%Y%m%d')::date AS last_movement_date,
       cast(coalesce(paid.total_paid, 0) AS decimal(38,2)) AS total_paid,
       cast(mu.avg_gb AS double) AS avg_monthly_usage_gb, coalesce(t.n, 0) AS support_tickets,
       cast(DATE '2026-07-01' - d.signup_date AS integer) AS days_as_customer
FROM dim_customer d
LEFT JOIN mv ON d.customer_id = mv.customer_id
LEFT JOIN dim_product p ON mv.pid = p.product_id
LEFT JOIN paid ON d.customer_id = paid.customer_id
LEFT JOIN mu ON d.customer_id = mu.customer_id
LEFT JOIN t ON d.customer_id = t.customer_id""",
}


# Float columns built from running products, which the two engines accumulate in a
# different order; they are compared to 6 decimal places.
FLOAT_TOLERANT = {"customer_lifetime_value": ("expected_remaining_months", "expected_future_revenue",
                                              "lifetime_value")}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_report_over_current_versions(spark, data_root, name, sample):
    data_dir = f"{data_root}/{sample}"
    sql = CURRENT.format(billing=f"{data_dir}/fact_billing.parquet")
    body = QUERIES[name]
    sql = sql.rstrip() + (body if body.lstrip().startswith(",") else "\n" + body)
    expected = duck(data_dir).execute(sql)
    df = getattr(jobs, name)(spark, data_dir)
    columns = [d[0] for d in expected.description]
    assert df.columns == columns
    rows = expected.fetchall()
    tolerant = FLOAT_TOLERANT.get(name, ())
    if tolerant:
        df = df.select(*[F.round(c, 6).alias(c) if c in tolerant else F.col(c) for c in df.columns])
        at = [columns.index(c) for c in tolerant]
        rows = [tuple(round(v, 6) if i in at and v is not None else v for i, v in enumerate(r)) for r in rows]
    assert_same_rows(df.collect(), rows, name)
