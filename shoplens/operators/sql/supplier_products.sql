SELECT s.supplier_id, s.supplier_name, p.product_id, p.product_name, p.selling_price, p.stock_quantity,
       CASE WHEN p.stock_quantity > 10 THEN 'in_stock' WHEN p.stock_quantity >= 1 THEN 'low' ELSE 'out_of_stock' END
         AS availability,
       (SELECT MAX(u.purchase_date) FROM purchase_lines pl JOIN purchases u ON u.purchase_id = pl.purchase_id
         WHERE pl.product_id = p.product_id) AS last_purchase_date
FROM products p JOIN suppliers s ON s.supplier_id = p.supplier_id
