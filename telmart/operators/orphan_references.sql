-- Fact rows whose non-NULL foreign key has no parent.
SELECT 'fact_billing' AS child_table, 'customer_id' AS child_column, invoice_id AS row_key, customer_id AS missing_key FROM fact_billing WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'fact_movement', 'customer_id', movement_id, customer_id FROM fact_movement WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'fact_usage', 'customer_id', usage_id, customer_id FROM fact_usage WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'fact_campaign_dispatch', 'customer_id', dispatch_id, customer_id FROM fact_campaign_dispatch WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'fact_support_tickets', 'customer_id', ticket_id, customer_id FROM fact_support_tickets WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'fact_movement', 'previous_product_id', movement_id, previous_product_id FROM fact_movement WHERE previous_product_id IS NOT NULL AND previous_product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
UNION ALL SELECT 'fact_movement', 'new_product_id', movement_id, new_product_id FROM fact_movement WHERE new_product_id IS NOT NULL AND new_product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
UNION ALL SELECT 'fact_usage', 'product_id', usage_id, product_id FROM fact_usage WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
UNION ALL SELECT 'fact_movement', 'conversion_campaign_id', movement_id, conversion_campaign_id FROM fact_movement WHERE conversion_campaign_id IS NOT NULL AND conversion_campaign_id NOT IN (SELECT campaign_id FROM dim_campaign WHERE campaign_id IS NOT NULL)
UNION ALL SELECT 'fact_campaign_dispatch', 'campaign_id', dispatch_id, campaign_id FROM fact_campaign_dispatch WHERE campaign_id IS NOT NULL AND campaign_id NOT IN (SELECT campaign_id FROM dim_campaign WHERE campaign_id IS NOT NULL)
