WITH h AS (
  SELECT d.employee_id, d.order_id FROM deliveries d JOIN employees e ON e.employee_id = d.employee_id
  WHERE e.position = 'Delivery Staff'
  UNION ALL
  SELECT o.employee_id, o.order_id FROM sales_orders o JOIN employees e ON e.employee_id = o.employee_id
  WHERE e.position IS DISTINCT FROM 'Delivery Staff'
), r AS (
  SELECT h.employee_id, o.order_id, o.order_date, o.status, o.customer_id,
         row_number() OVER (PARTITION BY h.employee_id ORDER BY o.order_date DESC, o.order_id DESC) AS rank
  FROM h JOIN sales_orders o ON o.order_id = h.order_id
)
SELECT r.employee_id, CAST(r.rank AS INTEGER) AS rank, r.order_id, r.order_date, r.status,
       CAST(COALESCE((SELECT SUM(l.quantity * l.price_per_unit) FROM order_lines l WHERE l.order_id = r.order_id), 0)
            AS DECIMAL(18,2)) AS total,
       c.first_name || ' ' || c.last_name AS customer_name
FROM r LEFT JOIN customers c ON c.customer_id = r.customer_id
WHERE r.rank <= 10
