-- Tickets per month, channel and reason, with spelling normalised to the domains.
WITH t AS (
  SELECT date_trunc('month', strptime(cast(open_date_id AS varchar), '%Y%m%d'))::date AS month,
         CASE lower(trim(support_channel)) WHEN 'app' THEN 'App' WHEN 'phone' THEN 'Phone'
              WHEN 'website' THEN 'Website' WHEN 'store' THEN 'Store'
              WHEN 'social media' THEN 'Social Media' ELSE trim(support_channel) END AS support_channel,
         CASE lower(trim(contact_reason)) WHEN 'invoice question' THEN 'Invoice question'
              WHEN 'technical issue' THEN 'Technical issue' WHEN 'plan change' THEN 'Plan change'
              WHEN 'cancellation request' THEN 'Cancellation request'
              WHEN 'information' THEN 'Information' WHEN 'complaint' THEN 'Complaint'
              ELSE trim(contact_reason) END AS contact_reason,
         CASE lower(trim(ticket_status)) WHEN 'resolved' THEN 'Resolved'
              WHEN 'in progress' THEN 'In Progress' WHEN 'pending' THEN 'Pending'
              ELSE trim(ticket_status) END AS ticket_status,
         customer_id
  FROM fact_support_tickets
)
SELECT month, support_channel, contact_reason, count(*) AS tickets,
       count(*) FILTER (WHERE ticket_status IS NULL OR ticket_status <> 'Resolved') AS unresolved,
       count(DISTINCT customer_id) AS customers
FROM t GROUP BY 1, 2, 3
