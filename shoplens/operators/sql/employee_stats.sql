WITH h AS (
  SELECT e.employee_id, o.order_id, o.status, e.position = 'Delivery Staff' AS courier,
         COALESCE((SELECT SUM(l.quantity * l.price_per_unit) FROM order_lines l WHERE l.order_id = o.order_id), 0) AS total
  FROM employees e
  JOIN sales_orders o ON (e.position = 'Delivery Staff'
                          AND o.order_id IN (SELECT d.order_id FROM deliveries d WHERE d.employee_id = e.employee_id))
                      OR (e.position IS DISTINCT FROM 'Delivery Staff' AND o.employee_id = e.employee_id)
)
SELECT e.employee_id, e.position,
       CAST((SELECT COUNT(*) FROM h WHERE h.employee_id = e.employee_id) AS BIGINT) AS orders_handled,
       CAST(COALESCE((SELECT SUM(total) FROM h WHERE h.employee_id = e.employee_id), 0) AS DECIMAL(18,2)) AS sales,
       CAST((SELECT COUNT(*) FROM h WHERE h.employee_id = e.employee_id
             AND ((courier AND status IN ('Ready to Deliver', 'Scheduled for Delivery'))
                  OR (NOT courier AND status = 'Pending'))) AS BIGINT) AS pending,
       CAST((SELECT COUNT(*) FROM h WHERE h.employee_id = e.employee_id AND status = 'Completed') AS BIGINT) AS completed,
       CAST((SELECT COUNT(*) FROM purchases u WHERE u.received_by = e.employee_id) AS BIGINT) AS purchases_received,
       CAST(COALESCE((SELECT SUM(total_cost) FROM purchases u WHERE u.received_by = e.employee_id), 0) AS DECIMAL(18,2))
         AS received_cost
FROM employees e
