-- Count and summed totals of the Completed / 'an' order list.
SELECT CAST(COUNT(*) AS BIGINT) AS order_count, CAST(COALESCE(SUM(total), 0) AS DECIMAL(18,2)) AS sum_total
FROM (
  SELECT o.order_id,
         COALESCE((SELECT SUM(l.quantity * l.price_per_unit) FROM order_lines l WHERE l.order_id = o.order_id), 0) AS total
  FROM sales_orders o JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.status = 'Completed'
    AND (c.first_name ILIKE '%an%' ESCAPE '\' OR c.last_name ILIKE '%an%' ESCAPE '\' OR c.email ILIKE '%an%' ESCAPE '\'
         OR c.phone_number ILIKE '%an%' ESCAPE '\' OR CAST(o.order_id AS VARCHAR) ILIKE '%an%' ESCAPE '\')
) s
