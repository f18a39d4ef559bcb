SELECT product_id,
  CASE WHEN product_name IS NULL OR regexp_matches(product_name, '^\s*$') THEN 'name_required'
       WHEN selling_price < 0 THEN 'price_negative'
       WHEN stock_quantity < 0 THEN 'stock_negative' END AS reason
FROM products
