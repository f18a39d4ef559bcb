-- Delivery view of every order for courier 4.
SELECT o.order_id, o.status, o.order_date, c.address AS home_address, d.delivery_address, d.scheduled_date,
       d.delivery_date,
       CAST(COALESCE((SELECT SUM(l.quantity * l.price_per_unit) FROM order_lines l WHERE l.order_id = o.order_id), 0)
            AS DECIMAL(18,2)) AS total,
       CAST((SELECT COUNT(*) FROM order_lines l WHERE l.order_id = o.order_id) AS BIGINT) AS line_count,
       CAST(COALESCE((SELECT SUM(l.quantity) FROM order_lines l WHERE l.order_id = o.order_id), 0) AS BIGINT) AS units,
       COALESCE(d.employee_id = 4, false) AS is_assigned
FROM sales_orders o
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN deliveries d ON d.order_id = o.order_id
