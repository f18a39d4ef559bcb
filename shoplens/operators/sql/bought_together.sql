WITH held AS (
  SELECT DISTINCT l.order_id, l.product_id FROM order_lines l JOIN sales_orders o ON o.order_id = l.order_id
  WHERE o.status = 'Completed' AND l.product_id IS NOT NULL
), counts AS (SELECT product_id, COUNT(*) AS orders FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together,
  ca.orders AS orders_a, cb.orders AS orders_b,
  CAST(COUNT(*) AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM held)
    / (CAST(ca.orders AS DOUBLE) * cb.orders) AS lift
FROM held a JOIN held b ON b.order_id = a.order_id AND a.product_id < b.product_id
JOIN counts ca ON ca.product_id = a.product_id JOIN counts cb ON cb.product_id = b.product_id
GROUP BY a.product_id, b.product_id, ca.orders, cb.orders
