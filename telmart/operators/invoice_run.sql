-- Invoices for June 2026, due on 15 July: each day of a plan charged once, whatever contracts cover it.
WITH days AS (
  SELECT DISTINCT customer_id, product_id, day::date AS day
  FROM fact_subscription, (SELECT unnest(generate_series(TIMESTAMP '2026-06-01', TIMESTAMP '2026-06-30', INTERVAL 1 DAY)) AS day)
  WHERE strftime(day, '%Y%m%d')::int BETWEEN start_date_id AND coalesce(end_date_id, 99991231)
), charges AS (
  SELECT customer_id, round(round(monthly_fee::decimal(18,6), 2)::decimal(18,2) * count(*) / 30.0, 2)::decimal(18,2) AS charge
  FROM days JOIN dim_product USING (product_id) GROUP BY customer_id, product_id, monthly_fee
)
SELECT customer_id - (SELECT min(customer_id) FROM fact_subscription) + (SELECT max(invoice_id) FROM fact_billing) + 1 AS invoice_id,
       customer_id, 20260715 AS due_date_id, NULL::int AS payment_date_id, sum(charge)::double AS total_amount,
       0.0::double AS paid_amount, 'Open' AS invoice_status
FROM charges GROUP BY customer_id
