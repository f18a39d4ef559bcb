WITH v AS (
  SELECT 'suppliers' t, supplier_id k, 'primary_key' r, 'supplier_id' c FROM suppliers GROUP BY supplier_id HAVING supplier_id IS NULL OR COUNT(*) > 1
  UNION ALL SELECT 'products', product_id, 'primary_key', 'product_id' FROM products GROUP BY product_id HAVING product_id IS NULL OR COUNT(*) > 1
  UNION ALL SELECT 'employees', employee_id, 'primary_key', 'employee_id' FROM employees GROUP BY employee_id HAVING employee_id IS NULL OR COUNT(*) > 1
  UNION ALL SELECT 'customers', customer_id, 'primary_key', 'customer_id' FROM customers GROUP BY customer_id HAVING customer_id IS NULL OR COUNT(*) > 1
  UNION ALL SELECT 'sales_orders', order_id, 'primary_key', 'order_id' FROM sales_orders GROUP BY order_id HAVING order_id IS NULL OR COUNT(*) > 1
  UNION ALL SELECT 'order_lines', order_line_id, 'primary_key', 'order_line_id' FROM order_lines GROUP BY order_line_id HAVING order_line_id IS NULL OR COUNT(*) > 1
  UNION ALL SELECT 'payments', payment_id, 'primary_key', 'payment_id' FROM payments GROUP BY payment_id HAVING payment_id IS NULL OR COUNT(*) > 1
  UNION ALL SELECT 'deliveries', order_id, 'primary_key', 'order_id' FROM deliveries GROUP BY order_id HAVING order_id IS NULL OR COUNT(*) > 1
  UNION ALL SELECT 'purchases', purchase_id, 'primary_key', 'purchase_id' FROM purchases GROUP BY purchase_id HAVING purchase_id IS NULL OR COUNT(*) > 1
  UNION ALL SELECT 'purchase_lines', purchase_line_id, 'primary_key', 'purchase_line_id' FROM purchase_lines GROUP BY purchase_line_id HAVING purchase_line_id IS NULL OR COUNT(*) > 1
  UNION ALL SELECT 'customers', customer_id, 'unique', 'email' FROM customers WHERE lower(email) IN (SELECT lower(email) FROM customers WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'employees', employee_id, 'unique', 'email' FROM employees WHERE lower(email) IN (SELECT lower(email) FROM employees WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
  UNION ALL SELECT 'suppliers', supplier_id, 'not_null', 'supplier_name' FROM suppliers WHERE supplier_name IS NULL
  UNION ALL SELECT 'products', product_id, 'not_null', 'product_name' FROM products WHERE product_name IS NULL
  UNION ALL SELECT 'products', product_id, 'not_null', 'selling_price' FROM products WHERE selling_price IS NULL
  UNION ALL SELECT 'customers', customer_id, 'not_null', 'first_name' FROM customers WHERE first_name IS NULL
  UNION ALL SELECT 'customers', customer_id, 'not_null', 'last_name' FROM customers WHERE last_name IS NULL
  UNION ALL SELECT 'employees', employee_id, 'not_null', 'first_name' FROM employees WHERE first_name IS NULL
  UNION ALL SELECT 'employees', employee_id, 'not_null', 'last_name' FROM employees WHERE last_name IS NULL
  UNION ALL SELECT 'sales_orders', order_id, 'not_null', 'order_date' FROM sales_orders WHERE order_date IS NULL
  UNION ALL SELECT 'order_lines', order_line_id, 'not_null', 'quantity' FROM order_lines WHERE quantity IS NULL
  UNION ALL SELECT 'order_lines', order_line_id, 'not_null', 'price_per_unit' FROM order_lines WHERE price_per_unit IS NULL
  UNION ALL SELECT 'purchases', purchase_id, 'not_null', 'purchase_date' FROM purchases WHERE purchase_date IS NULL
  UNION ALL SELECT 'purchases', purchase_id, 'not_null', 'total_cost' FROM purchases WHERE total_cost IS NULL
  UNION ALL SELECT 'purchase_lines', purchase_line_id, 'not_null', 'quantity_purchased' FROM purchase_lines WHERE quantity_purchased IS NULL
  UNION ALL SELECT 'purchase_lines', purchase_line_id, 'not_null', 'cost_per_unit' FROM purchase_lines WHERE cost_per_unit IS NULL
  UNION ALL SELECT 'payments', payment_id, 'not_null', 'payment_date' FROM payments WHERE payment_date IS NULL
  UNION ALL SELECT 'payments', payment_id, 'not_null', 'amount_paid' FROM payments WHERE amount_paid IS NULL
  UNION ALL SELECT 'payments', payment_id, 'not_null', 'payment_method' FROM payments WHERE payment_method IS NULL
  UNION ALL SELECT 'suppliers', supplier_id, 'length', 'supplier_name' FROM suppliers WHERE length(supplier_name) > 100
  UNION ALL SELECT 'suppliers', supplier_id, 'length', 'contact_person' FROM suppliers WHERE length(contact_person) > 100
  UNION ALL SELECT 'suppliers', supplier_id, 'length', 'phone_number' FROM suppliers WHERE length(phone_number) > 20
  UNION ALL SELECT 'suppliers', supplier_id, 'length', 'email' FROM suppliers WHERE length(email) > 100
  UNION ALL SELECT 'products', product_id, 'length', 'product_name' FROM products WHERE length(product_name) > 200
  UNION ALL SELECT 'products', product_id, 'length', 'dimensions' FROM products WHERE length(dimensions) > 100
  UNION ALL SELECT 'products', product_id, 'length', 'color' FROM products WHERE length(color) > 50
  UNION ALL SELECT 'products', product_id, 'length', 'material' FROM products WHERE length(material) > 100
  UNION ALL SELECT 'products', product_id, 'length', 'category_name' FROM products WHERE length(category_name) > 100
  UNION ALL SELECT 'customers', customer_id, 'length', 'first_name' FROM customers WHERE length(first_name) > 50
  UNION ALL SELECT 'customers', customer_id, 'length', 'last_name' FROM customers WHERE length(last_name) > 50
  UNION ALL SELECT 'customers', customer_id, 'length', 'email' FROM customers WHERE length(email) > 100
  UNION ALL SELECT 'customers', customer_id, 'length', 'phone_number' FROM customers WHERE length(phone_number) > 20
  UNION ALL SELECT 'employees', employee_id, 'length', 'first_name' FROM employees WHERE length(first_name) > 50
  UNION ALL SELECT 'employees', employee_id, 'length', 'last_name' FROM employees WHERE length(last_name) > 50
  UNION ALL SELECT 'employees', employee_id, 'length', 'position' FROM employees WHERE length(position) > 50
  UNION ALL SELECT 'employees', employee_id, 'length', 'phone_number' FROM employees WHERE length(phone_number) > 20
  UNION ALL SELECT 'employees', employee_id, 'length', 'email' FROM employees WHERE length(email) > 100
  UNION ALL SELECT 'sales_orders', order_id, 'length', 'status' FROM sales_orders WHERE length(status) > 50
  UNION ALL SELECT 'payments', payment_id, 'length', 'payment_method' FROM payments WHERE length(payment_method) > 50
  UNION ALL SELECT 'products', product_id, 'foreign_key', 'supplier_id' FROM products WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)
  UNION ALL SELECT 'purchases', purchase_id, 'foreign_key', 'supplier_id' FROM purchases WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)
  UNION ALL SELECT 'sales_orders', order_id, 'foreign_key', 'customer_id' FROM sales_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'sales_orders', order_id, 'foreign_key', 'employee_id' FROM sales_orders WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
  UNION ALL SELECT 'deliveries', order_id, 'foreign_key', 'employee_id' FROM deliveries WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
  UNION ALL SELECT 'purchases', purchase_id, 'foreign_key', 'received_by' FROM purchases WHERE received_by IS NOT NULL AND received_by NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
  UNION ALL SELECT 'order_lines', order_line_id, 'foreign_key', 'order_id' FROM order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM sales_orders WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'payments', payment_id, 'foreign_key', 'order_id' FROM payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM sales_orders WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'deliveries', order_id, 'foreign_key', 'order_id' FROM deliveries WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM sales_orders WHERE order_id IS NOT NULL)
  UNION ALL SELECT 'order_lines', order_line_id, 'foreign_key', 'product_id' FROM order_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'purchase_lines', purchase_line_id, 'foreign_key', 'product_id' FROM purchase_lines WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'purchase_lines', purchase_line_id, 'foreign_key', 'purchase_id' FROM purchase_lines WHERE purchase_id IS NOT NULL AND purchase_id NOT IN (SELECT purchase_id FROM purchases WHERE purchase_id IS NOT NULL)
)
SELECT DISTINCT t AS table_name, CAST(k AS BIGINT) AS row_key, r AS rule, c AS column_name FROM v
