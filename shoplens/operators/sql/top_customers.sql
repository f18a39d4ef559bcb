-- The customer with the highest Completed spend; ties by smaller id.
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank, *
FROM (
  SELECT c.customer_id, c.first_name, c.last_name,
         CAST(SUM(l.quantity * l.price_per_unit) AS DECIMAL(18,2)) AS spend
  FROM customers c
  JOIN sales_orders o ON o.customer_id = c.customer_id AND o.status = 'Completed'
  JOIN order_lines l ON l.order_id = o.order_id
  GROUP BY c.customer_id, c.first_name, c.last_name
) s
ORDER BY spend DESC, customer_id
LIMIT 1
