-- Best plan from a category the customer lacks, by how often it is held with the customer's plans.
WITH held AS (
  SELECT DISTINCT s.customer_id, s.product_id, p.category
  FROM fact_subscription s JOIN dim_product p ON p.product_id = s.product_id
  WHERE s.start_date_id <= 20260701 AND (s.end_date_id IS NULL OR s.end_date_id >= 20260701)
), holders AS (
  SELECT product_id, count(*) AS n FROM held GROUP BY 1
), affinity AS (
  SELECT a.product_id AS held_id, b.product_id, b.category, count(*) / any_value(h.n) AS score
  FROM held a JOIN held b ON b.customer_id = a.customer_id JOIN holders h ON h.product_id = a.product_id
  GROUP BY 1, 2, 3
), candidates AS (
  SELECT h.customer_id, f.product_id, max(f.score) AS score
  FROM held h JOIN affinity f ON f.held_id = h.product_id
  WHERE NOT EXISTS (SELECT 1 FROM held o WHERE o.customer_id = h.customer_id AND o.category = f.category)
  GROUP BY 1, 2
)
SELECT customer_id, product_id, score FROM candidates
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) = 1
