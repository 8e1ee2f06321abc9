-- Spells on each plan at 2026-07-01: a plan change starts a spell on its new plan, the next change ends it.
WITH d AS (
  SELECT customer_id, date_id, arg_max_null(new_product_id, movement_id) AS product_id
  FROM fact_movement WHERE customer_id IS NOT NULL AND date_id IS NOT NULL
  GROUP BY customer_id, date_id
), s AS (
  SELECT product_id, strptime(cast(date_id AS varchar), '%Y%m%d')::date AS start_day,
         strptime(cast(lead(date_id) OVER (PARTITION BY customer_id ORDER BY date_id) AS varchar), '%Y%m%d')::date
           AS end_day
  FROM d
)
SELECT s.product_id, p.product_name, p.category AS product_category, count(*) AS spells,
       count(end_day) AS completed_spells, avg(end_day - start_day) AS avg_completed_days,
       count(*) - count(end_day) AS open_spells,
       avg(CASE WHEN end_day IS NULL THEN DATE '2026-07-01' - start_day END) AS avg_open_days
FROM s LEFT JOIN dim_product p ON s.product_id = p.product_id
WHERE s.product_id IS NOT NULL
GROUP BY s.product_id, p.product_name, p.category
