WITH named AS (SELECT customer_id, NULLIF(lower(trim(email, E' \t\n\r')), '') AS email FROM customers)
SELECT n.customer_id,
  CASE WHEN n.email IS NULL THEN n.customer_id ELSE MIN(n.customer_id) OVER (PARTITION BY n.email) END AS kept_id,
  (SELECT COUNT(*) FROM sales_orders o WHERE o.customer_id = n.customer_id) AS orders
FROM named n
