-- Per customer: all, Pending, Completed order counts and Completed spend.
SELECT c.customer_id,
       CAST((SELECT COUNT(*) FROM sales_orders o WHERE o.customer_id = c.customer_id) AS BIGINT) AS total_orders,
       CAST((SELECT COUNT(*) FROM sales_orders o WHERE o.customer_id = c.customer_id AND o.status = 'Pending') AS BIGINT) AS pending_orders,
       CAST((SELECT COUNT(*) FROM sales_orders o WHERE o.customer_id = c.customer_id AND o.status = 'Completed') AS BIGINT) AS completed_orders,
       CAST(COALESCE((SELECT SUM(l.quantity * l.price_per_unit) FROM sales_orders o JOIN order_lines l ON l.order_id = o.order_id
                      WHERE o.customer_id = c.customer_id AND o.status = 'Completed'), 0) AS DECIMAL(18,2)) AS completed_spend
FROM customers c
