-- Completed units and revenue per product for orders dated 2025-01-01 to 2025-06-30.
SELECT p.product_id, p.product_name,
       CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(SUM(l.quantity * l.price_per_unit) AS DECIMAL(18,2)) AS revenue
FROM order_lines l
JOIN sales_orders o ON o.order_id = l.order_id AND o.status = 'Completed'
  AND o.order_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
JOIN products p ON p.product_id = l.product_id
GROUP BY p.product_id, p.product_name
