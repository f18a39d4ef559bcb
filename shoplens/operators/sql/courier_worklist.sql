SELECT d.employee_id AS courier_id, o.order_id, o.status, o.order_date, d.scheduled_date, d.delivery_address,
       CAST(COALESCE((SELECT SUM(l.quantity * l.price_per_unit) FROM order_lines l WHERE l.order_id = o.order_id), 0)
            AS DECIMAL(18,2)) AS total,
       c.first_name || ' ' || c.last_name AS customer_name
FROM deliveries d
JOIN sales_orders o ON o.order_id = d.order_id AND o.status IN ('Ready to Deliver', 'Scheduled for Delivery')
LEFT JOIN customers c ON c.customer_id = o.customer_id
WHERE d.employee_id IS NOT NULL
