-- Primary-key values found on two or more rows of a raw table.
SELECT 'dim_customer' AS table_name, customer_id AS key_value, count(*) AS occurrences FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'dim_product', product_id, count(*) FROM dim_product WHERE product_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'dim_campaign', campaign_id, count(*) FROM dim_campaign WHERE campaign_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'fact_billing', invoice_id, count(*) FROM fact_billing WHERE invoice_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'fact_movement', movement_id, count(*) FROM fact_movement WHERE movement_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'fact_usage', usage_id, count(*) FROM fact_usage WHERE usage_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'fact_campaign_dispatch', dispatch_id, count(*) FROM fact_campaign_dispatch WHERE dispatch_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'fact_support_tickets', ticket_id, count(*) FROM fact_support_tickets WHERE ticket_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
