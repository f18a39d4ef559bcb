SELECT COALESCE(NULLIF(category_name, ''), 'Other') AS category,
       CAST(COUNT(*) AS BIGINT) AS product_count,
       CAST(COALESCE(SUM(selling_price * COALESCE(stock_quantity, 0)), 0) AS DECIMAL(18,2)) AS stock_value
FROM products
GROUP BY 1
