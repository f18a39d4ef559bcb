SELECT y.payment_id, y.order_id, y.payment_date, y.amount_paid, y.payment_method, o.status AS order_status, o.customer_id
FROM payments y JOIN sales_orders o ON o.order_id = y.order_id
