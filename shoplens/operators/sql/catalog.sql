-- In-stock products matching 'oak' in name or material, category 'living room' ignoring case.
SELECT p.product_id, p.product_name, p.material, p.category_name, p.selling_price, p.stock_quantity, s.supplier_name
FROM products p LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
WHERE p.stock_quantity > 0
  AND (p.product_name ILIKE '%oak%' ESCAPE '\' OR p.material ILIKE '%oak%' ESCAPE '\')
  AND lower(p.category_name) = lower('living room')
