SELECT p.product_id, p.product_name, p.category_name, p.selling_price, p.stock_quantity,
       CASE WHEN p.stock_quantity < 10 THEN 'Low' WHEN p.stock_quantity < 20 THEN 'Medium' ELSE 'Good' END AS stock_band,
       CAST(p.selling_price * COALESCE(p.stock_quantity, 0) AS DECIMAL(18,2)) AS stock_value,
       s.supplier_name
FROM products p LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
