-- Products at any stock matching 'chair', any category.
SELECT p.product_id, p.product_name, p.material, p.category_name, p.selling_price, p.stock_quantity,
       p.supplier_id, s.supplier_name
FROM products p LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
WHERE p.product_name ILIKE '%chair%' ESCAPE '\' OR p.material ILIKE '%chair%' ESCAPE '\'
