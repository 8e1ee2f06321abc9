-- Raw rows with NULL in a required column.
SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, customer_id AS row_key FROM dim_customer WHERE customer_id IS NULL
UNION ALL SELECT 'dim_product', 'product_id', product_id FROM dim_product WHERE product_id IS NULL
UNION ALL SELECT 'dim_campaign', 'campaign_id', campaign_id FROM dim_campaign WHERE campaign_id IS NULL
UNION ALL SELECT 'fact_billing', 'invoice_id', invoice_id FROM fact_billing WHERE invoice_id IS NULL
UNION ALL SELECT 'fact_billing', 'customer_id', invoice_id FROM fact_billing WHERE customer_id IS NULL
UNION ALL SELECT 'fact_movement', 'movement_id', movement_id FROM fact_movement WHERE movement_id IS NULL
UNION ALL SELECT 'fact_movement', 'customer_id', movement_id FROM fact_movement WHERE customer_id IS NULL
UNION ALL SELECT 'fact_usage', 'usage_id', usage_id FROM fact_usage WHERE usage_id IS NULL
UNION ALL SELECT 'fact_usage', 'customer_id', usage_id FROM fact_usage WHERE customer_id IS NULL
UNION ALL SELECT 'fact_usage', 'product_id', usage_id FROM fact_usage WHERE product_id IS NULL
UNION ALL SELECT 'fact_campaign_dispatch', 'dispatch_id', dispatch_id FROM fact_campaign_dispatch WHERE dispatch_id IS NULL
UNION ALL SELECT 'fact_campaign_dispatch', 'customer_id', dispatch_id FROM fact_campaign_dispatch WHERE customer_id IS NULL
UNION ALL SELECT 'fact_campaign_dispatch', 'campaign_id', dispatch_id FROM fact_campaign_dispatch WHERE campaign_id IS NULL
UNION ALL SELECT 'fact_support_tickets', 'ticket_id', ticket_id FROM fact_support_tickets WHERE ticket_id IS NULL
UNION ALL SELECT 'fact_support_tickets', 'customer_id', ticket_id FROM fact_support_tickets WHERE customer_id IS NULL
