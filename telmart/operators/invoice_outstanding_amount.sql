-- Amount still owed on each invoice row.
SELECT invoice_id, customer_id, invoice_status,
       cast(cast(total_amount AS decimal(10,2)) - cast(paid_amount AS decimal(10,2)) AS decimal(11,2))
         AS outstanding_amount
FROM fact_billing
