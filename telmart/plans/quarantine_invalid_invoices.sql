-- Quarantined raw invoices with the first rule each breaks.
WITH ids AS (SELECT invoice_id FROM fact_billing GROUP BY invoice_id HAVING count(*) > 1),
known AS (SELECT DISTINCT customer_id FROM dim_customer),
r AS (
  SELECT b.*,
         CASE WHEN b.customer_id IS NULL THEN 'missing_customer'
              WHEN k.customer_id IS NULL THEN 'unknown_customer'
              WHEN b.total_amount < 0 OR b.paid_amount < 0 THEN 'negative_amount'
              WHEN i.invoice_id IS NOT NULL THEN 'repeated_invoice_id' END AS reason
  FROM fact_billing b
  LEFT JOIN known k ON b.customer_id = k.customer_id
  LEFT JOIN ids i ON b.invoice_id = i.invoice_id
)
SELECT * FROM r WHERE reason IS NOT NULL
