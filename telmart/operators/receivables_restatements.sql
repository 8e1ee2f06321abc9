-- Closing receivables of each month by the invoice versions known at the end of it and of each later month.
WITH v AS (
  SELECT DISTINCT load_seq, invoice_id, strptime(load_date_id::varchar, '%Y%m%d')::date AS loaded,
         strptime(due_date_id::varchar, '%Y%m%d')::date AS due,
         strptime(coalesce(payment_date_id, due_date_id)::varchar, '%Y%m%d')::date AS paid_on,
         round(total_amount::decimal(18,6), 2)::decimal(38,2) AS total, round(paid_amount::decimal(18,6), 2)::decimal(38,2) AS paid
  FROM fact_invoice_version
), months AS (
  SELECT unnest(generate_series(date_trunc('month', min(loaded))::timestamp, TIMESTAMP '2026-06-01', INTERVAL 1 MONTH))::date AS month FROM v
), known AS (
  SELECT month AS known_month, arg_max(due, load_seq) AS due, arg_max(paid_on, load_seq) AS paid_on,
         arg_max(total, load_seq) AS total, arg_max(paid, load_seq) AS paid
  FROM months JOIN v ON loaded <= last_day(month) GROUP BY month, invoice_id
), balances AS (
  SELECT b.month AS balance_month, k.month AS known_month,
         coalesce((SELECT sum(CASE WHEN due <= last_day(b.month) THEN total ELSE 0 END - CASE WHEN paid_on <= last_day(b.month) THEN paid ELSE 0 END)
                   FROM known WHERE known_month = k.month), 0)::decimal(38,2) AS balance
  FROM months b JOIN months k ON k.month >= b.month
)
SELECT balance_month, known_month, balance,
       (balance - first_value(balance) OVER (PARTITION BY balance_month ORDER BY known_month))::decimal(38,2) AS revision
FROM balances
