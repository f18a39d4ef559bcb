SELECT o.order_id, o.order_date,
       CAST(COALESCE((SELECT SUM(l.quantity * l.price_per_unit) FROM order_lines l WHERE l.order_id = o.order_id), 0)
            AS DECIMAL(18,2)) AS total,
       o.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.phone_number,
       d.delivery_address, d.employee_id AS courier_id, d.scheduled_date, d.employee_id IS NOT NULL AS is_assigned
FROM sales_orders o
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN deliveries d ON d.order_id = o.order_id
WHERE o.status = 'Ready to Deliver'
