-- One row of dashboard counts.
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM products) AS product_count,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM products WHERE stock_quantity < 10) AS low_stock_products,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM sales_orders WHERE status = 'Pending') AS pending_orders,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM sales_orders) AS total_orders
