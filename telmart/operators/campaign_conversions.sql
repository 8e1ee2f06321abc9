-- Credited plan changes (dated within the campaign), revenue and converted recipients.
WITH m AS (
  SELECT m.conversion_campaign_id AS campaign_id, m.customer_id,
         strptime(cast(m.date_id AS varchar), '%Y%m%d')::date AS day,
         cast(m.new_value AS decimal(10,2)) - cast(m.previous_value AS decimal(10,2))
           - cast(m.applied_discount AS decimal(10,2)) AS impact
  FROM fact_movement m JOIN dim_campaign k
    ON m.conversion_campaign_id = k.campaign_id
   AND strptime(cast(m.date_id AS varchar), '%Y%m%d')::date BETWEEN k.start_date AND k.end_date
), ms AS (
  SELECT campaign_id, count(*) AS n, count(DISTINCT customer_id) AS custs, sum(impact) AS impact
  FROM m GROUP BY campaign_id
), d AS (
  SELECT campaign_id, customer_id, strptime(cast(date_id AS varchar), '%Y%m%d')::date AS day
  FROM fact_campaign_dispatch WHERE customer_id IS NOT NULL
), r AS (
  SELECT campaign_id, count(DISTINCT customer_id) AS recipients FROM d GROUP BY campaign_id
), cv AS (
  SELECT d.campaign_id, count(DISTINCT d.customer_id) AS converted
  FROM d JOIN m ON d.campaign_id = m.campaign_id AND d.customer_id = m.customer_id AND m.day >= d.day
  GROUP BY d.campaign_id
)
SELECT k.campaign_id, coalesce(ms.n, 0) AS attributed_movements,
       coalesce(ms.custs, 0) AS attributed_customers,
       cast(coalesce(ms.impact, 0) AS decimal(38,2)) AS revenue_impact,
       coalesce(r.recipients, 0) AS recipients, coalesce(cv.converted, 0) AS converted_recipients,
       CASE WHEN r.recipients > 0 THEN coalesce(cv.converted, 0) / r.recipients END AS conversion_rate
FROM dim_campaign k
LEFT JOIN ms ON k.campaign_id = ms.campaign_id
LEFT JOIN r ON k.campaign_id = r.campaign_id
LEFT JOIN cv ON k.campaign_id = cv.campaign_id
