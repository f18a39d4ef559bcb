SELECT employee_id, first_name, last_name, position FROM employees WHERE position IN ('Sales Associate', 'Manager')
