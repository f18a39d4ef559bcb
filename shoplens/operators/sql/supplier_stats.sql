SELECT s.supplier_id,
       CAST((SELECT COUNT(*) FROM products p WHERE p.supplier_id = s.supplier_id) AS BIGINT) AS product_count,
       CAST((SELECT COUNT(*) FROM purchases u WHERE u.supplier_id = s.supplier_id) AS BIGINT) AS purchase_count,
       (SELECT MAX(purchase_date) FROM purchases u WHERE u.supplier_id = s.supplier_id) AS last_purchase_date
FROM suppliers s
