-- Completed revenue and units by current category as stored.
SELECT p.category_name,
       CAST(SUM(l.quantity * l.price_per_unit) AS DECIMAL(18,2)) AS revenue,
       CAST(SUM(l.quantity) AS BIGINT) AS units
FROM order_lines l
JOIN sales_orders o ON o.order_id = l.order_id AND o.status = 'Completed'
JOIN products p ON p.product_id = l.product_id
GROUP BY p.category_name
