-- Churn per signup month at 2026-07-01.
SELECT date_trunc('month', signup_date)::date AS signup_month, count(*) AS customers,
       count(*) FILTER (WHERE cancellation_date <= DATE '2026-07-01') AS cancelled,
       count(*) FILTER (WHERE cancellation_date <= DATE '2026-07-01'
                          AND cancellation_date - signup_date <= 365) AS cancelled_first_year,
       count(*) FILTER (WHERE cancellation_date <= DATE '2026-07-01') / count(*) AS churn_rate
FROM dim_customer GROUP BY 1
