-- Plan changes keeping the credited campaign only when dated within its run.
SELECT m.movement_id, m.date_id, m.customer_id, m.movement_type,
       m.previous_product_id, m.new_product_id,
       CASE WHEN k.campaign_id IS NOT NULL THEN m.conversion_campaign_id END AS conversion_campaign_id,
       m.previous_value, m.new_value, m.applied_discount
FROM fact_movement m
LEFT JOIN dim_campaign k
  ON m.conversion_campaign_id = k.campaign_id
 AND strptime(cast(m.date_id AS varchar), '%Y%m%d')::date BETWEEN k.start_date AND k.end_date
