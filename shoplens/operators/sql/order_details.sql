SELECT o.order_id, o.order_date, o.status, o.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       e.first_name || ' ' || e.last_name AS employee_name,
       CAST(COALESCE((SELECT SUM(l.quantity * l.price_per_unit) FROM order_lines l WHERE l.order_id = o.order_id), 0)
            AS DECIMAL(18,2)) AS total,
       COALESCE((SELECT list({'order_line_id': l.order_line_id, 'product_id': l.product_id,
                              'product_name': p.product_name, 'quantity': l.quantity,
                              'price_per_unit': l.price_per_unit, 'amount': l.quantity * l.price_per_unit}
                             ORDER BY l.order_line_id)
                 FROM order_lines l JOIN products p ON p.product_id = l.product_id WHERE l.order_id = o.order_id), [])
         AS lines,
       COALESCE((SELECT list({'payment_id': y.payment_id, 'payment_date': y.payment_date,
                              'amount_paid': y.amount_paid, 'payment_method': y.payment_method}
                             ORDER BY y.payment_date, y.payment_id)
                 FROM payments y WHERE y.order_id = o.order_id), []) AS payments,
       (SELECT {'delivery_address': d.delivery_address, 'scheduled_date': d.scheduled_date,
                'delivery_date': d.delivery_date, 'courier_id': d.employee_id,
                'courier_name': k.first_name || ' ' || k.last_name}
        FROM deliveries d LEFT JOIN employees k ON k.employee_id = d.employee_id WHERE d.order_id = o.order_id) AS delivery
FROM sales_orders o
JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN employees e ON e.employee_id = o.employee_id
