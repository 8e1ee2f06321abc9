-- Usage per plan category and month; unknown or NULL plans form a NULL category.
WITH u AS (SELECT DISTINCT * FROM fact_usage)
SELECT date_trunc('month', strptime(cast(u.date_ref_id AS varchar), '%Y%m%d'))::date AS month,
       p.category AS product_category,
       count(*) AS records, count(DISTINCT u.customer_id) AS customers,
       cast(sum(cast(u.data_usage_gb AS decimal(10,2))) AS decimal(38,2)) AS data_gb,
       cast(sum(u.voice_minutes) AS bigint) AS voice_minutes,
       cast(sum(u.sms_count) AS bigint) AS sms_count
FROM u LEFT JOIN dim_product p ON u.product_id = p.product_id
GROUP BY 1, 2
