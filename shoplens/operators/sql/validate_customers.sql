SELECT customer_id,
  CASE WHEN first_name IS NULL OR regexp_matches(first_name, '^\s*$') THEN 'first_name_required'
       WHEN NOT regexp_matches(regexp_replace(first_name, '^\s+|\s+$', '', 'g'), '^[A-Za-z\s]*$') THEN 'first_name_invalid'
       WHEN last_name IS NULL OR regexp_matches(last_name, '^\s*$') THEN 'last_name_required'
       WHEN NOT regexp_matches(regexp_replace(last_name, '^\s+|\s+$', '', 'g'), '^[A-Za-z\s]*$') THEN 'last_name_invalid'
       WHEN phone_number IS NOT NULL AND NOT regexp_matches(phone_number, '^\s*$')
            AND NOT regexp_matches(regexp_replace(phone_number, '^\s+|\s+$', '', 'g'), '^\p{Nd}+$') THEN 'phone_invalid'
  END AS reason
FROM customers
