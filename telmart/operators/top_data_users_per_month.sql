-- Ten heaviest data users per month, ties by customer_id.
WITH u AS (SELECT DISTINCT * FROM fact_usage),
m AS (
  SELECT date_trunc('month', strptime(cast(date_ref_id AS varchar), '%Y%m%d'))::date AS month,
         customer_id, cast(sum(cast(data_usage_gb AS decimal(10,2))) AS decimal(38,2)) AS data_gb
  FROM u GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY data_gb DESC, customer_id ASC) AS rnk FROM m
)
SELECT month, cast(rnk AS integer) AS rank, customer_id, data_gb FROM r WHERE rnk <= 10
