SELECT l.order_line_id, l.order_id, l.product_id, p.product_name, p.material, p.color, p.dimensions,
       l.quantity, l.price_per_unit, l.quantity * l.price_per_unit AS amount
FROM order_lines l JOIN products p ON p.product_id = l.product_id
