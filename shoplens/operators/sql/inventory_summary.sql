SELECT CAST(COUNT(*) AS BIGINT) AS product_count,
       CAST(COALESCE(SUM(stock_quantity), 0) AS BIGINT) AS total_units,
       CAST(COALESCE(SUM(stock_quantity * selling_price), 0) AS DECIMAL(18,2)) AS total_value,
       CAST(COUNT(*) FILTER (WHERE stock_quantity < 10) AS BIGINT) AS low_count,
       CAST(COUNT(*) FILTER (WHERE stock_quantity >= 10 AND stock_quantity < 20) AS BIGINT) AS medium_count,
       CAST(COUNT(*) FILTER (WHERE stock_quantity IS NULL OR stock_quantity >= 20) AS BIGINT) AS good_count
FROM products
