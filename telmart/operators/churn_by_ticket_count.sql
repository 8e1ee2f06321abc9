-- Churn by number of support tickets opened, at 2026-07-01.
WITH t AS (SELECT customer_id, count(*) AS n FROM fact_support_tickets GROUP BY customer_id),
c AS (
  SELECT CASE WHEN coalesce(t.n, 0) = 0 THEN '0' WHEN t.n = 1 THEN '1' WHEN t.n = 2 THEN '2'
              WHEN t.n <= 4 THEN '3-4' ELSE '5+' END AS ticket_band,
         d.cancellation_date <= DATE '2026-07-01' AS cancelled
  FROM dim_customer d LEFT JOIN t ON d.customer_id = t.customer_id
)
SELECT ticket_band, count(*) AS customers, count(*) FILTER (WHERE cancelled) AS cancelled,
       count(*) FILTER (WHERE cancelled) / count(*) AS churn_rate
FROM c GROUP BY 1
