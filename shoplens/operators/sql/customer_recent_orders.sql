-- Each customer's 10 most recent orders with totals.
SELECT customer_id, CAST(rank AS INTEGER) AS rank, order_id, order_date, status, total
FROM (
  SELECT o.customer_id, o.order_id, o.order_date, o.status,
         row_number() OVER (PARTITION BY o.customer_id ORDER BY o.order_date DESC, o.order_id DESC) AS rank,
         CAST(COALESCE((SELECT SUM(l.quantity * l.price_per_unit) FROM order_lines l WHERE l.order_id = o.order_id), 0)
              AS DECIMAL(18,2)) AS total
  FROM sales_orders o WHERE o.customer_id IS NOT NULL
) t
WHERE rank <= 10
