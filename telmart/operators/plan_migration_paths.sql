-- Customers per sequence of plans: the first change's previous plan, then each day's resulting plan.
WITH d AS (
  SELECT customer_id, date_id,
         arg_min_null(previous_product_id, movement_id) AS first_prev,
         arg_max_null(new_product_id, movement_id) AS last_new
  FROM fact_movement WHERE customer_id IS NOT NULL AND date_id IS NOT NULL
  GROUP BY customer_id, date_id
), c AS (
  SELECT customer_id,
         arg_min_null(first_prev, date_id) AS start_plan,
         list(coalesce(cast(last_new AS varchar), 'none') ORDER BY date_id) AS after
  FROM d GROUP BY customer_id
), p AS (
  SELECT CASE WHEN start_plan IS NULL THEN after ELSE list_prepend(cast(start_plan AS varchar), after) END AS plans
  FROM c
)
SELECT array_to_string(plans, ' > ') AS path, cast(len(plans) AS integer) AS plans, count(*) AS customers
FROM p GROUP BY 1, 2
