-- The 5 products with most units in Completed orders, ties by smaller id.
SELECT CAST(row_number() OVER (ORDER BY units DESC, product_id) AS INTEGER) AS rank, *
FROM (
  SELECT p.product_id, p.product_name,
         CAST(SUM(l.quantity) AS BIGINT) AS units,
         CAST(SUM(l.quantity * l.price_per_unit) AS DECIMAL(18,2)) AS revenue
  FROM order_lines l
  JOIN sales_orders o ON o.order_id = l.order_id AND o.status = 'Completed'
  JOIN products p ON p.product_id = l.product_id
  GROUP BY p.product_id, p.product_name
) s
ORDER BY units DESC, product_id
LIMIT 5
