-- Customers matching the term 'an' in id, names, email, phone or address.
SELECT * FROM customers
WHERE CAST(customer_id AS VARCHAR) ILIKE '%an%' ESCAPE '\' OR first_name ILIKE '%an%' ESCAPE '\'
   OR last_name ILIKE '%an%' ESCAPE '\' OR email ILIKE '%an%' ESCAPE '\'
   OR phone_number ILIKE '%an%' ESCAPE '\' OR address ILIKE '%an%' ESCAPE '\'
