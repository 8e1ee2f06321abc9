-- Messaged versus not-messaged conversion per dispatch channel, over (customer, campaign) pairs
-- whose active period overlaps the campaign's run; a conversion is a non-cancellation plan change
-- dated within the run.  Written as the direct pairing of every customer with every campaign.
WITH s AS (
  SELECT customer_id, min(signup_date) AS since, max(coalesce(cancellation_date, DATE '2026-07-01')) AS until
  FROM dim_customer
  WHERE customer_id IS NOT NULL AND signup_date < coalesce(cancellation_date, DATE '2026-07-01')
  GROUP BY customer_id
), aud AS (
  SELECT k.campaign_id, k.dispatch_channel, s.customer_id,
         EXISTS (SELECT 1 FROM fact_campaign_dispatch d
                 WHERE d.campaign_id = k.campaign_id AND d.customer_id = s.customer_id) AS messaged,
         EXISTS (SELECT 1 FROM fact_movement m
                 WHERE m.customer_id = s.customer_id AND m.movement_type <> 'Cancellation'
                   AND strptime(cast(m.date_id AS varchar), '%Y%m%d')::date BETWEEN k.start_date AND k.end_date)
           AS converted
  FROM dim_campaign k JOIN s ON s.since <= k.end_date AND s.until >= k.start_date
), ch AS (
  SELECT k.dispatch_channel, count(*) AS campaigns,
         sum((SELECT count(*) FROM aud WHERE aud.campaign_id = k.campaign_id)) AS eligible,
         sum((SELECT count(*) FROM aud WHERE aud.campaign_id = k.campaign_id AND messaged)) AS messaged,
         sum((SELECT count(*) FROM aud WHERE aud.campaign_id = k.campaign_id AND messaged AND converted))
           AS messaged_converted,
         sum((SELECT count(*) FROM aud WHERE aud.campaign_id = k.campaign_id AND NOT messaged)) AS not_messaged,
         sum((SELECT count(*) FROM aud WHERE aud.campaign_id = k.campaign_id AND NOT messaged AND converted))
           AS not_messaged_converted
  FROM dim_campaign k WHERE k.campaign_id IS NOT NULL GROUP BY k.dispatch_channel
)
SELECT dispatch_channel, campaigns, cast(eligible AS bigint) AS eligible, cast(messaged AS bigint) AS messaged,
       cast(messaged_converted AS bigint) AS messaged_converted,
       CASE WHEN messaged > 0 THEN messaged_converted / messaged END AS messaged_rate,
       cast(not_messaged AS bigint) AS not_messaged, cast(not_messaged_converted AS bigint) AS not_messaged_converted,
       CASE WHEN not_messaged > 0 THEN not_messaged_converted / not_messaged END AS not_messaged_rate,
       CASE WHEN messaged > 0 THEN messaged_converted / messaged END
         - CASE WHEN not_messaged > 0 THEN not_messaged_converted / not_messaged END AS uplift
FROM ch
