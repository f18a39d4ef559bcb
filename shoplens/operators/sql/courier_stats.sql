SELECT e.employee_id,
       CAST((SELECT COUNT(*) FROM deliveries d JOIN sales_orders o ON o.order_id = d.order_id
             WHERE d.employee_id = e.employee_id AND o.status = 'Completed') AS BIGINT) AS completed,
       CAST((SELECT COUNT(*) FROM deliveries d JOIN sales_orders o ON o.order_id = d.order_id
             WHERE d.employee_id = e.employee_id AND o.status IN ('Ready to Deliver', 'Scheduled for Delivery')) AS BIGINT)
         AS active,
       CAST((SELECT COUNT(*) FROM sales_orders WHERE status = 'Ready to Deliver') AS BIGINT) AS queue_size
FROM employees e WHERE e.position = 'Delivery Staff'
