-- Staff matching 'an'.
SELECT employee_id, first_name, last_name, position, phone_number, email FROM employees
WHERE first_name ILIKE '%an%' ESCAPE '\' OR last_name ILIKE '%an%' ESCAPE '\' OR email ILIKE '%an%' ESCAPE '\'
   OR position ILIKE '%an%' ESCAPE '\' OR phone_number ILIKE '%an%' ESCAPE '\'
