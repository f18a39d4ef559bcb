SELECT 'supplier' AS kind, supplier_id AS id, supplier_name AS name FROM suppliers
UNION ALL SELECT 'customer', customer_id, first_name || ' ' || last_name FROM customers
UNION ALL SELECT 'employee', employee_id, first_name || ' ' || last_name FROM employees
