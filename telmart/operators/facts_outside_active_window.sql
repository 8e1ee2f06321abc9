-- Invoices, plan changes and tickets dated outside the customer's active period (2026-07-01).
WITH e AS (
  SELECT 'fact_billing' AS table_name, invoice_id AS row_key, customer_id,
         strptime(cast(due_date_id AS varchar), '%Y%m%d')::date AS event_date FROM fact_billing
  UNION ALL
  SELECT 'fact_movement', movement_id, customer_id,
         strptime(cast(date_id AS varchar), '%Y%m%d')::date FROM fact_movement
  UNION ALL
  SELECT 'fact_support_tickets', ticket_id, customer_id,
         strptime(cast(open_date_id AS varchar), '%Y%m%d')::date FROM fact_support_tickets
)
SELECT e.table_name, e.row_key, e.customer_id, e.event_date
FROM e JOIN dim_customer c ON e.customer_id = c.customer_id
WHERE NOT coalesce(c.signup_date < coalesce(c.cancellation_date, DATE '2026-07-01')
                   AND e.event_date >= c.signup_date
                   AND e.event_date <= coalesce(c.cancellation_date, DATE '2026-07-01'), false)
