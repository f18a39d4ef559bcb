-- Orders holding 'bedroom' lines (ignoring case), with that category's units and value only.
SELECT o.order_id, o.order_date, o.status, o.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       CAST(SUM(l.quantity) AS BIGINT) AS category_units,
       CAST(SUM(l.quantity * l.price_per_unit) AS DECIMAL(18,2)) AS category_total
FROM sales_orders o
JOIN customers c ON c.customer_id = o.customer_id
JOIN order_lines l ON l.order_id = o.order_id
JOIN products p ON p.product_id = l.product_id AND lower(p.category_name) = lower('bedroom')
GROUP BY o.order_id, o.order_date, o.status, o.customer_id, c.first_name, c.last_name
