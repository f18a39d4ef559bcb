-- Rows and partitions of the ten tables as written.
SELECT 'suppliers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(1 AS BIGINT) AS partitions FROM suppliers
UNION ALL
SELECT 'products' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(1 AS BIGINT) AS partitions FROM products
UNION ALL
SELECT 'employees' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(1 AS BIGINT) AS partitions FROM employees
UNION ALL
SELECT 'customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(1 AS BIGINT) AS partitions FROM customers
UNION ALL
SELECT 'sales_orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(DISTINCT strftime(order_date, '%Y-%m')) AS BIGINT) AS partitions FROM sales_orders
UNION ALL
SELECT 'order_lines' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(1 AS BIGINT) AS partitions FROM order_lines
UNION ALL
SELECT 'payments' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(1 AS BIGINT) AS partitions FROM payments
UNION ALL
SELECT 'deliveries' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(1 AS BIGINT) AS partitions FROM deliveries
UNION ALL
SELECT 'purchases' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(1 AS BIGINT) AS partitions FROM purchases
UNION ALL
SELECT 'purchase_lines' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(1 AS BIGINT) AS partitions FROM purchase_lines
