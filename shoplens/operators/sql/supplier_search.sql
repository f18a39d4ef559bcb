-- Suppliers matching 'workshop', with product counts.
SELECT s.supplier_id, s.supplier_name, s.contact_person, s.phone_number, s.email,
       CAST(COUNT(p.product_id) AS BIGINT) AS product_count
FROM suppliers s LEFT JOIN products p ON p.supplier_id = s.supplier_id
WHERE s.supplier_name ILIKE '%workshop%' ESCAPE '\' OR s.contact_person ILIKE '%workshop%' ESCAPE '\'
   OR s.email ILIKE '%workshop%' ESCAPE '\' OR s.phone_number ILIKE '%workshop%' ESCAPE '\'
GROUP BY s.supplier_id, s.supplier_name, s.contact_person, s.phone_number, s.email
