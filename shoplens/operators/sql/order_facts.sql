SELECT o.order_id, o.order_date, strftime(o.order_date, '%Y-%m') AS order_month, o.status, o.customer_id,
       trim(c.first_name) || ' ' || trim(c.last_name) AS customer_name, o.employee_id,
       CAST((SELECT COUNT(*) FROM order_lines l WHERE l.order_id = o.order_id) AS BIGINT) AS line_count,
       CAST(COALESCE((SELECT SUM(l.quantity) FROM order_lines l WHERE l.order_id = o.order_id), 0) AS BIGINT) AS units,
       CAST(COALESCE((SELECT SUM(l.quantity * l.price_per_unit) FROM order_lines l WHERE l.order_id = o.order_id), 0)
            AS DECIMAL(18,2)) AS total,
       CAST(COALESCE((SELECT SUM(y.amount_paid) FROM payments y WHERE y.order_id = o.order_id), 0) AS DECIMAL(18,2)) AS paid,
       CAST((SELECT COUNT(*) FROM payments y WHERE y.order_id = o.order_id) AS BIGINT) AS payment_count,
       d.employee_id AS courier_id, d.scheduled_date, d.delivery_date
FROM sales_orders o
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN deliveries d ON d.order_id = o.order_id
