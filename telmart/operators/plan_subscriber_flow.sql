-- Subscribers gained and lost per plan and month, running subscribers and run-rate revenue.
WITH m AS (
  SELECT new_product_id, previous_product_id,
         date_trunc('month', strptime(cast(date_id AS varchar), '%Y%m%d'))::date AS month
  FROM fact_movement WHERE customer_id IS NOT NULL
), f AS (
  SELECT new_product_id AS product_id, month, 1 AS gained, 0 AS lost FROM m WHERE new_product_id IS NOT NULL
  UNION ALL
  SELECT previous_product_id, month, 0, 1 FROM m WHERE previous_product_id IS NOT NULL
), g AS (
  SELECT f.product_id, f.month, cast(sum(gained) AS bigint) AS gained, cast(sum(lost) AS bigint) AS lost,
         cast(p.monthly_fee AS decimal(10,2)) AS fee
  FROM f JOIN dim_product p ON f.product_id = p.product_id
  GROUP BY f.product_id, f.month, p.monthly_fee
)
SELECT product_id, month, gained, lost, gained - lost AS net_change,
       cast(sum(gained - lost) OVER (PARTITION BY product_id ORDER BY month
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bigint) AS subscribers,
       cast(sum(gained - lost) OVER (PARTITION BY product_id ORDER BY month
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * fee AS decimal(38,2))
         AS run_rate_revenue
FROM g
