-- Dearest and cheapest product, ties to the smaller id.
(SELECT 'max' AS kind, product_id, product_name, selling_price FROM products ORDER BY selling_price DESC, product_id LIMIT 1)
UNION ALL
(SELECT 'min' AS kind, product_id, product_name, selling_price FROM products ORDER BY selling_price ASC, product_id LIMIT 1)
