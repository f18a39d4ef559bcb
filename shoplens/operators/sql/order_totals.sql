-- Every order with its total, line count and units from its own lines.
SELECT o.order_id,
       CAST(COALESCE(SUM(l.quantity * l.price_per_unit), 0) AS DECIMAL(18,2)) AS total,
       CAST(COUNT(l.order_line_id) AS BIGINT) AS line_count,
       CAST(COALESCE(SUM(l.quantity), 0) AS BIGINT) AS units
FROM sales_orders o LEFT JOIN order_lines l ON l.order_id = o.order_id
GROUP BY o.order_id
