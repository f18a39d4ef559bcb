-- Orders of any status per customer, zeros kept.
SELECT c.customer_id, c.first_name, c.last_name, CAST(COUNT(o.order_id) AS BIGINT) AS order_count
FROM customers c LEFT JOIN sales_orders o ON o.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
