-- Retention curve per signup month at 2026-07-01, written as one row per customer and month offset.
WITH c AS (
  SELECT signup_date, cancellation_date,
         unnest(generate_series(0, date_diff('month', signup_date, DATE '2026-07-01'))) AS k
  FROM dim_customer WHERE signup_date IS NOT NULL AND signup_date <= DATE '2026-07-01'
), o AS (
  SELECT date_trunc('month', signup_date)::date AS signup_month, k,
         cancellation_date IS NULL OR cancellation_date > (signup_date + to_months(k))::date AS kept
  FROM c WHERE (signup_date + to_months(k))::date <= DATE '2026-07-01'
)
SELECT signup_month, cast(k AS integer) AS months_since_signup, count(*) AS customers,
       count(*) FILTER (WHERE kept) AS retained,
       count(*) FILTER (WHERE kept) / count(*) AS retention_rate
FROM o GROUP BY signup_month, k
