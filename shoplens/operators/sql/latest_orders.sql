-- The 5 newest orders with a matching customer.
SELECT CAST(row_number() OVER (ORDER BY order_date DESC, order_id DESC) AS INTEGER) AS rank,
       order_id, order_date, status, customer_name, total
FROM (
  SELECT o.order_id, o.order_date, o.status, c.first_name || ' ' || c.last_name AS customer_name,
         CAST(COALESCE(SUM(l.quantity * l.price_per_unit), 0) AS DECIMAL(18,2)) AS total
  FROM sales_orders o
  JOIN customers c ON c.customer_id = o.customer_id
  LEFT JOIN order_lines l ON l.order_id = o.order_id
  GROUP BY o.order_id, o.order_date, o.status, c.first_name, c.last_name
) t
ORDER BY order_date DESC, order_id DESC
LIMIT 5
