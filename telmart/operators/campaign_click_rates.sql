-- Sends, recipients, clicks and click rate for every campaign, each dispatch_id once.
WITH d AS (SELECT DISTINCT * FROM fact_campaign_dispatch),
a AS (
  SELECT campaign_id, count(*) AS dispatches, count(DISTINCT customer_id) AS recipients,
         count(*) FILTER (WHERE clicked_link) AS clicks, count(clicked_link) AS known
  FROM d GROUP BY campaign_id
)
SELECT k.campaign_id, k.campaign_name, k.dispatch_channel,
       coalesce(a.dispatches, 0) AS dispatches, coalesce(a.recipients, 0) AS recipients,
       coalesce(a.clicks, 0) AS clicks,
       CASE WHEN a.known > 0 THEN a.clicks / a.known END AS click_rate
FROM dim_campaign k LEFT JOIN a ON k.campaign_id = a.campaign_id
