-- Usage totals per customer and month, each usage_id once.
WITH u AS (SELECT DISTINCT * FROM fact_usage)
SELECT customer_id,
       date_trunc('month', strptime(cast(date_ref_id AS varchar), '%Y%m%d'))::date AS month,
       count(*) AS records,
       cast(sum(cast(data_usage_gb AS decimal(10,2))) AS decimal(38,2)) AS data_gb,
       cast(sum(voice_minutes) AS bigint) AS voice_minutes,
       cast(sum(sms_count) AS bigint) AS sms_count
FROM u GROUP BY 1, 2
