-- Orders dated 2025-12-31 minus 30 days or later, with total and customer.
SELECT o.order_id, o.order_date, o.status,
       CAST(COALESCE(SUM(l.quantity * l.price_per_unit), 0) AS DECIMAL(18,2)) AS total,
       o.customer_id, c.first_name || ' ' || c.last_name AS customer_name
FROM sales_orders o
JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN order_lines l ON l.order_id = o.order_id
WHERE o.order_date >= DATE '2025-12-31' - INTERVAL 30 DAY
GROUP BY o.order_id, o.order_date, o.status, o.customer_id, c.first_name, c.last_name
