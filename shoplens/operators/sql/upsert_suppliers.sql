-- Outcome per request of the upsert suppliers job (as of 2026-01-01).
WITH f AS (SELECT DISTINCT ON (seq) * FROM form_submissions WHERE form = 'supplier_upsert'),
v AS (SELECT * FROM f WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
r AS (
  SELECT seq, actor_id, actor_role, payload,
         COALESCE(json_extract_string(payload, '$.supplier_id'), '') AS key_text,
         CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.supplier_id')), '[+-]?[0-9]{1,18}')
              THEN CAST(trim(json_extract_string(payload, '$.supplier_id')) AS BIGINT) END AS target
  FROM v
),
d AS (
  SELECT r.*, regexp_full_match(key_text, '\s*') AS is_insert,
         CASE WHEN actor_role IS NULL OR actor_role NOT IN ('employee', 'manager') THEN 'role'
              WHEN NOT regexp_full_match(key_text, '\s*') AND s.supplier_id IS NULL THEN 'not_found'
              WHEN regexp_full_match(COALESCE(json_extract_string(payload, '$.supplier_name'), ''), '\s*') THEN 'name_required'
              WHEN NOT regexp_full_match(COALESCE(json_extract_string(payload, '$.contact_person'), ''), '\s*')
                   AND NOT regexp_full_match(trim(COALESCE(json_extract_string(payload, '$.contact_person'), '')), '[A-Za-z\s]*') THEN 'contact_invalid'
              WHEN NOT regexp_full_match(COALESCE(json_extract_string(payload, '$.phone_number'), ''), '\s*')
                   AND NOT regexp_full_match(trim(COALESCE(json_extract_string(payload, '$.phone_number'), '')), '\p{Nd}+') THEN 'phone_invalid' END AS reason
  FROM r LEFT JOIN suppliers s ON s.supplier_id = r.target
)
SELECT seq,
       CAST(CASE WHEN is_insert THEN CASE WHEN reason IS NULL
                 THEN COALESCE((SELECT max(supplier_id) FROM suppliers), 0) + seq END
            ELSE target END AS BIGINT) AS supplier_id,
       is_insert, reason IS NULL AS accepted, reason
FROM d
