-- Customer months whose data volume is more than 3 standard deviations from the customer's other months (at least 6 months).
WITH u AS (SELECT DISTINCT * FROM fact_usage),
m AS (
  SELECT customer_id,
         date_trunc('month', strptime(cast(date_ref_id AS varchar), '%Y%m%d'))::date AS month,
         cast(sum(cast(data_usage_gb AS decimal(10,2))) AS decimal(38,2)) AS data_gb
  FROM u GROUP BY 1, 2
), s AS (
  SELECT m.customer_id, m.month, m.data_gb, avg(cast(o.data_gb AS double)) AS mean_gb,
         stddev_pop(cast(o.data_gb AS double)) AS stddev_gb
  FROM m JOIN m o ON m.customer_id = o.customer_id AND m.month <> o.month
  GROUP BY 1, 2, 3 HAVING count(*) >= 5 AND stddev_pop(cast(o.data_gb AS double)) > 0.0001
)
SELECT customer_id, month, data_gb, mean_gb, stddev_gb,
       (cast(data_gb AS double) - mean_gb) / stddev_gb AS z_score
FROM s WHERE abs((cast(data_gb AS double) - mean_gb) / stddev_gb) > 3.0
