-- Active period of each customer at 2026-07-01.
SELECT customer_id, signup_date, coalesce(cancellation_date, DATE '2026-07-01') AS window_end,
       signup_date < coalesce(cancellation_date, DATE '2026-07-01') AS has_active_window
FROM dim_customer
