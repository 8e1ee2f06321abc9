-- Time to resolve and reopened tickets per channel and reason, from the tickets' status changes.
WITH events AS (
  SELECT DISTINCT event_id, ticket_id, changed_at, lower(trim(ticket_status)) = 'resolved' AS resolved
  FROM fact_ticket_event
), ordered AS (
  SELECT *, lag(resolved) OVER w AS before, lead(event_id) OVER w IS NULL AS is_last
  FROM events WINDOW w AS (PARTITION BY ticket_id ORDER BY changed_at, event_id)
), per_ticket AS (
  SELECT ticket_id, bool_or(is_last AND resolved) AS resolved, bool_or(before AND NOT resolved) AS reopened,
         (epoch_us(max(changed_at) FILTER (WHERE resolved AND NOT coalesce(before, false)))
          - epoch_us(min(changed_at))) / 3600000000.0 AS hours
  FROM ordered GROUP BY 1
), tickets AS (
  SELECT ticket_id,
         CASE lower(trim(support_channel)) WHEN 'app' THEN 'App' WHEN 'phone' THEN 'Phone'
              WHEN 'website' THEN 'Website' WHEN 'store' THEN 'Store'
              WHEN 'social media' THEN 'Social Media' ELSE trim(support_channel) END AS support_channel,
         CASE lower(trim(contact_reason)) WHEN 'invoice question' THEN 'Invoice question'
              WHEN 'technical issue' THEN 'Technical issue' WHEN 'plan change' THEN 'Plan change'
              WHEN 'cancellation request' THEN 'Cancellation request'
              WHEN 'information' THEN 'Information' WHEN 'complaint' THEN 'Complaint'
              ELSE trim(contact_reason) END AS contact_reason
  FROM fact_support_tickets
)
SELECT support_channel, contact_reason, count(*) AS tickets,
       count(*) FILTER (WHERE p.resolved) AS resolved, count(*) FILTER (WHERE p.reopened) AS reopened,
       avg(hours) FILTER (WHERE p.resolved) AS mean_hours,
       median(hours) FILTER (WHERE p.resolved) AS median_hours
FROM tickets t LEFT JOIN per_ticket p ON p.ticket_id = t.ticket_id
GROUP BY 1, 2
