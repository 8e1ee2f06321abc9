-- Subscriber base per month at 2026-07-01, counting each month's base directly from the customer rows.
WITH v AS (
  SELECT signup_date, cancellation_date FROM dim_customer
  WHERE signup_date IS NOT NULL AND signup_date <= DATE '2026-07-01'
    AND (cancellation_date IS NULL OR cancellation_date >= signup_date)
), m AS (
  SELECT unnest(generate_series(date_trunc('month', (SELECT min(signup_date) FROM v)),
                                DATE '2026-07-01', INTERVAL 1 MONTH))::date AS month
), b AS (
  SELECT m.month,
    (SELECT count(*) FROM v WHERE signup_date < m.month
       AND (cancellation_date IS NULL OR cancellation_date > DATE '2026-07-01' OR cancellation_date >= m.month))
      AS opening_subscribers,
    (SELECT count(*) FROM v WHERE date_trunc('month', signup_date) = m.month) AS new_subscribers,
    (SELECT count(*) FROM v WHERE cancellation_date <= DATE '2026-07-01'
       AND date_trunc('month', cancellation_date) = m.month) AS cancellations
  FROM m
)
SELECT month, opening_subscribers, new_subscribers, cancellations,
       opening_subscribers + new_subscribers - cancellations AS closing_subscribers,
       CASE WHEN opening_subscribers > 0 THEN cancellations / opening_subscribers END AS churn_rate
FROM b
