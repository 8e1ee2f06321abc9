-- Plans held on at least one day of each month, by subscriptions up to 2026-07-01.
WITH spans AS (
  SELECT customer_id, product_id,
         strptime(cast(start_date_id AS varchar), '%Y%m%d')::date AS since,
         least(coalesce(strptime(cast(end_date_id AS varchar), '%Y%m%d')::date, DATE '2026-07-01'),
               DATE '2026-07-01') AS until
  FROM fact_subscription
), held AS (
  SELECT DISTINCT customer_id, m.month::date AS month, product_id
  FROM (SELECT * FROM spans WHERE since <= until) s,
       LATERAL (SELECT unnest(generate_series(date_trunc('month', s.since)::timestamp,
                                              date_trunc('month', s.until)::timestamp, INTERVAL 1 MONTH)) AS month) m
)
SELECT customer_id, month, product_id,
       cast(count(*) OVER (PARTITION BY customer_id, month) AS int) AS plans_held
FROM held
