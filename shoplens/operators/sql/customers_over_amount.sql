-- Customers whose Completed spend is strictly above 2000.
SELECT c.customer_id, c.first_name, c.last_name, c.email,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS completed_orders,
       CAST(SUM(l.quantity * l.price_per_unit) AS DECIMAL(18,2)) AS spend
FROM customers c
JOIN sales_orders o ON o.customer_id = c.customer_id AND o.status = 'Completed'
JOIN order_lines l ON l.order_id = o.order_id
GROUP BY c.customer_id, c.first_name, c.last_name, c.email
HAVING SUM(l.quantity * l.price_per_unit) > 2000
