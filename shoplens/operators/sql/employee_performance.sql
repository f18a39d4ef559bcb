WITH tot AS (
  SELECT o.order_id, o.employee_id, o.status,
         COALESCE((SELECT SUM(l.quantity * l.price_per_unit) FROM order_lines l WHERE l.order_id = o.order_id), 0) AS total
  FROM sales_orders o
)
SELECT e.employee_id, e.first_name, e.last_name,
       CAST((SELECT COUNT(*) FROM tot WHERE tot.employee_id = e.employee_id) AS BIGINT) AS order_count,
       CAST(COALESCE((SELECT SUM(total) FROM tot WHERE tot.employee_id = e.employee_id), 0) AS DECIMAL(18,2)) AS total_sales,
       CAST((SELECT COUNT(*) FROM deliveries d JOIN tot ON tot.order_id = d.order_id
             WHERE d.employee_id = e.employee_id AND tot.status = 'Completed') AS BIGINT) AS delivered_orders,
       CAST(COALESCE((SELECT SUM(total) FROM deliveries d JOIN tot ON tot.order_id = d.order_id
             WHERE d.employee_id = e.employee_id AND tot.status = 'Completed'), 0) AS DECIMAL(18,2)) AS delivered_value,
       CAST((SELECT COUNT(*) FROM purchases u WHERE u.received_by = e.employee_id) AS BIGINT) AS received_purchases,
       CAST(COALESCE((SELECT SUM(total_cost) FROM purchases u WHERE u.received_by = e.employee_id), 0) AS DECIMAL(18,2))
         AS received_cost,
       CAST((SELECT COUNT(*) FROM tot WHERE tot.employee_id = e.employee_id)
          + (SELECT COUNT(*) FROM deliveries d JOIN tot ON tot.order_id = d.order_id
             WHERE d.employee_id = e.employee_id AND tot.status = 'Completed') AS BIGINT) AS activity
FROM employees e
