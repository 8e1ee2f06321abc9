-- Enriched invoices plus days_to_pay, counted only for calendar days [1900-01-01, 2026-07-01).
WITH b AS (
  SELECT f.invoice_id, f.customer_id,
         strptime(cast(f.due_date_id AS varchar), '%Y%m%d')::date AS due_date_id,
         strptime(cast(f.payment_date_id AS varchar), '%Y%m%d')::date AS payment_date_id,
         f.invoice_status,
         cast(f.total_amount AS decimal(10,2)) AS total_amount,
         cast(f.paid_amount AS decimal(10,2)) AS paid_amount,
         c.payment_method, c.credit_score
  FROM fact_billing f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
)
SELECT *,
  CASE WHEN due_date_id >= DATE '1900-01-01' AND due_date_id < DATE '2026-07-01'
        AND payment_date_id >= DATE '1900-01-01' AND payment_date_id < DATE '2026-07-01'
       THEN cast(payment_date_id - due_date_id AS integer) END AS days_to_pay
FROM b
