-- Customers by number of distinct plan categories used in a month.
WITH u AS (SELECT DISTINCT * FROM fact_usage),
c AS (
  SELECT date_trunc('month', strptime(cast(u.date_ref_id AS varchar), '%Y%m%d'))::date AS month,
         u.customer_id, cast(count(DISTINCT p.category) AS integer) AS categories_used
  FROM u JOIN dim_product p ON u.product_id = p.product_id
  GROUP BY 1, 2
)
SELECT month, categories_used, count(*) AS customers FROM c GROUP BY 1, 2
