-- Rows, NULL keys and repeated keys of the ten tables as loaded.
SELECT 'suppliers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE supplier_id IS NULL) AS BIGINT) AS key_nulls,
       CAST(COUNT(*) FILTER (WHERE supplier_id IN (SELECT supplier_id FROM suppliers GROUP BY supplier_id HAVING COUNT(*) > 1)) AS BIGINT) AS key_repeats
FROM suppliers
UNION ALL
SELECT 'products' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS key_nulls,
       CAST(COUNT(*) FILTER (WHERE product_id IN (SELECT product_id FROM products GROUP BY product_id HAVING COUNT(*) > 1)) AS BIGINT) AS key_repeats
FROM products
UNION ALL
SELECT 'employees' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE employee_id IS NULL) AS BIGINT) AS key_nulls,
       CAST(COUNT(*) FILTER (WHERE employee_id IN (SELECT employee_id FROM employees GROUP BY employee_id HAVING COUNT(*) > 1)) AS BIGINT) AS key_repeats
FROM employees
UNION ALL
SELECT 'customers' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS key_nulls,
       CAST(COUNT(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM customers GROUP BY customer_id HAVING COUNT(*) > 1)) AS BIGINT) AS key_repeats
FROM customers
UNION ALL
SELECT 'sales_orders' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS key_nulls,
       CAST(COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM sales_orders GROUP BY order_id HAVING COUNT(*) > 1)) AS BIGINT) AS key_repeats
FROM sales_orders
UNION ALL
SELECT 'order_lines' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE order_line_id IS NULL) AS BIGINT) AS key_nulls,
       CAST(COUNT(*) FILTER (WHERE order_line_id IN (SELECT order_line_id FROM order_lines GROUP BY order_line_id HAVING COUNT(*) > 1)) AS BIGINT) AS key_repeats
FROM order_lines
UNION ALL
SELECT 'payments' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE payment_id IS NULL) AS BIGINT) AS key_nulls,
       CAST(COUNT(*) FILTER (WHERE payment_id IN (SELECT payment_id FROM payments GROUP BY payment_id HAVING COUNT(*) > 1)) AS BIGINT) AS key_repeats
FROM payments
UNION ALL
SELECT 'deliveries' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS key_nulls,
       CAST(COUNT(*) FILTER (WHERE order_id IN (SELECT order_id FROM deliveries GROUP BY order_id HAVING COUNT(*) > 1)) AS BIGINT) AS key_repeats
FROM deliveries
UNION ALL
SELECT 'purchases' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE purchase_id IS NULL) AS BIGINT) AS key_nulls,
       CAST(COUNT(*) FILTER (WHERE purchase_id IN (SELECT purchase_id FROM purchases GROUP BY purchase_id HAVING COUNT(*) > 1)) AS BIGINT) AS key_repeats
FROM purchases
UNION ALL
SELECT 'purchase_lines' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(*) FILTER (WHERE purchase_line_id IS NULL) AS BIGINT) AS key_nulls,
       CAST(COUNT(*) FILTER (WHERE purchase_line_id IN (SELECT purchase_line_id FROM purchase_lines GROUP BY purchase_line_id HAVING COUNT(*) > 1)) AS BIGINT) AS key_repeats
FROM purchase_lines
