-- Completed order count and sales for the latest 6 months with a completed order.
SELECT month, CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(total) AS DECIMAL(18,2)) AS sales
FROM (
  SELECT o.order_id, strftime(o.order_date, '%Y-%m') AS month,
         COALESCE(SUM(l.quantity * l.price_per_unit), 0) AS total
  FROM sales_orders o LEFT JOIN order_lines l ON l.order_id = o.order_id
  WHERE o.status = 'Completed'
  GROUP BY o.order_id, o.order_date
) t
GROUP BY month
ORDER BY month DESC
LIMIT 6
