-- Completed orders whose customer names, email, phone or order id contain 'an'.
SELECT o.order_id, o.order_date, o.status,
       CAST(COALESCE((SELECT SUM(l.quantity * l.price_per_unit) FROM order_lines l WHERE l.order_id = o.order_id), 0)
            AS DECIMAL(18,2)) AS total,
       o.customer_id, c.first_name || ' ' || c.last_name AS customer_name, c.email, c.phone_number,
       e.first_name || ' ' || e.last_name AS employee_name
FROM sales_orders o
JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN employees e ON e.employee_id = o.employee_id
WHERE o.status = 'Completed'
  AND (c.first_name ILIKE '%an%' ESCAPE '\' OR c.last_name ILIKE '%an%' ESCAPE '\' OR c.email ILIKE '%an%' ESCAPE '\'
       OR c.phone_number ILIKE '%an%' ESCAPE '\' OR CAST(o.order_id AS VARCHAR) ILIKE '%an%' ESCAPE '\')
