SELECT supplier_id,
  CASE WHEN supplier_name IS NULL OR regexp_matches(supplier_name, '^\s*$') THEN 'name_required'
       WHEN contact_person IS NOT NULL AND NOT regexp_matches(contact_person, '^\s*$')
            AND NOT regexp_matches(regexp_replace(contact_person, '^\s+|\s+$', '', 'g'), '^[A-Za-z\s]*$') THEN 'contact_invalid'
       WHEN phone_number IS NOT NULL AND NOT regexp_matches(phone_number, '^\s*$')
            AND NOT regexp_matches(regexp_replace(phone_number, '^\s+|\s+$', '', 'g'), '^\p{Nd}+$') THEN 'phone_invalid'
  END AS reason
FROM suppliers
