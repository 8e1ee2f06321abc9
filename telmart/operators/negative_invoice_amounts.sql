-- Invoice fact rows with a negative billed or paid amount.
SELECT md5(cast(invoice_id AS varchar)) AS invoice_sk, 'total_amount' AS column_name,
       cast(total_amount AS decimal(10,2)) AS amount
FROM fact_billing b LEFT JOIN dim_customer c ON b.customer_id = c.customer_id
WHERE cast(total_amount AS decimal(10,2)) < 0
UNION ALL
SELECT md5(cast(invoice_id AS varchar)), 'paid_amount', cast(paid_amount AS decimal(10,2))
FROM fact_billing b LEFT JOIN dim_customer c ON b.customer_id = c.customer_id
WHERE cast(paid_amount AS decimal(10,2)) < 0
