SELECT d.employee_id, d.order_id, 'delivery' AS via
FROM deliveries d JOIN employees e ON e.employee_id = d.employee_id AND e.position = 'Delivery Staff'
UNION ALL
SELECT o.employee_id, o.order_id, 'order' AS via
FROM sales_orders o JOIN employees e ON e.employee_id = o.employee_id
WHERE e.position IS DISTINCT FROM 'Delivery Staff'
