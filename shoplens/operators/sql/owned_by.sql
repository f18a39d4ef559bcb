-- Orders and payments owned by the customers who sent forms as customers.
WITH ids AS (SELECT DISTINCT actor_id AS customer_id FROM form_submissions WHERE actor_role = 'customer'),
     o AS (SELECT order_id, customer_id FROM sales_orders WHERE customer_id IN (SELECT customer_id FROM ids))
SELECT 'order' AS kind, order_id AS row_id, order_id, customer_id FROM o
UNION ALL
SELECT 'payment' AS kind, y.payment_id AS row_id, o.order_id, o.customer_id FROM payments y JOIN o ON o.order_id = y.order_id
