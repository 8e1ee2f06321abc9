-- Plan changes between categories per movement type.
SELECT m.movement_type, pp.category AS previous_product_category, np.category AS new_product_category,
       count(*) AS movements, count(DISTINCT m.customer_id) AS customers,
       cast(sum(cast(m.new_value AS decimal(10,2)) - cast(m.previous_value AS decimal(10,2))
                - cast(m.applied_discount AS decimal(10,2))) AS decimal(38,2)) AS revenue_impact
FROM fact_movement m
LEFT JOIN dim_customer c ON m.customer_id = c.customer_id
LEFT JOIN dim_product pp ON m.previous_product_id = pp.product_id
LEFT JOIN dim_product np ON m.new_product_id = np.product_id
LEFT JOIN dim_campaign k ON m.conversion_campaign_id = k.campaign_id
GROUP BY 1, 2, 3
