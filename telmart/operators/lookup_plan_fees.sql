-- Plan changes with both values reset to the plans' monthly fees.
SELECT m.movement_id, m.date_id, m.customer_id, m.movement_type,
       m.previous_product_id, m.new_product_id, m.conversion_campaign_id,
       CASE WHEN m.previous_product_id IS NULL THEN 0.0 ELSE pp.monthly_fee END AS previous_value,
       CASE WHEN m.new_product_id IS NULL THEN 0.0 ELSE np.monthly_fee END AS new_value,
       m.applied_discount
FROM fact_movement m
LEFT JOIN dim_product pp ON m.previous_product_id = pp.product_id
LEFT JOIN dim_product np ON m.new_product_id = np.product_id
