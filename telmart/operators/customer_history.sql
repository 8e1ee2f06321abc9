WITH daily AS (
  SELECT customer_id, strptime(CAST(change_date_id AS VARCHAR), '%Y%m%d')::DATE AS day, city, state, payment_method, credit_score
  FROM dim_customer_change
  QUALIFY row_number() OVER (PARTITION BY customer_id, change_date_id ORDER BY change_id DESC) = 1
), starts AS (
  SELECT * FROM daily
  WINDOW w AS (PARTITION BY customer_id ORDER BY day)
  QUALIFY lag(day) OVER w IS NULL
    OR lag(city) OVER w IS DISTINCT FROM city OR lag(state) OVER w IS DISTINCT FROM state
    OR lag(payment_method) OVER w IS DISTINCT FROM payment_method OR lag(credit_score) OVER w IS DISTINCT FROM credit_score
)
SELECT customer_id, day AS valid_from,
       (lead(day) OVER (PARTITION BY customer_id ORDER BY day) - INTERVAL 1 DAY)::DATE AS valid_to,
       city, state, payment_method, credit_score
FROM starts
