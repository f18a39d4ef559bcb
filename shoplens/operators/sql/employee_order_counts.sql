-- Staff matching 'an', with deliveries counted for couriers and orders for others.
SELECT e.employee_id, e.first_name, e.last_name, e.position,
       CAST(CASE WHEN e.position = 'Delivery Staff'
                 THEN (SELECT COUNT(*) FROM deliveries d WHERE d.employee_id = e.employee_id)
                 ELSE (SELECT COUNT(*) FROM sales_orders o WHERE o.employee_id = e.employee_id) END AS BIGINT) AS order_count
FROM employees e
WHERE e.first_name ILIKE '%an%' ESCAPE '\' OR e.last_name ILIKE '%an%' ESCAPE '\' OR e.email ILIKE '%an%' ESCAPE '\'
   OR e.position ILIKE '%an%' ESCAPE '\' OR e.phone_number ILIKE '%an%' ESCAPE '\'
