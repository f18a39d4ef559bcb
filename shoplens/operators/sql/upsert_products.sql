-- Outcome per request of the upsert products job (as of 2026-01-01).
WITH f AS (SELECT DISTINCT ON (seq) * FROM form_submissions WHERE form = 'product_upsert'),
v AS (SELECT * FROM f WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
r AS (
  SELECT seq, actor_id, actor_role, payload,
         COALESCE(json_extract_string(payload, '$.product_id'), '') AS key_text,
         CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.product_id')), '[+-]?[0-9]{1,18}')
              THEN CAST(trim(json_extract_string(payload, '$.product_id')) AS BIGINT) END AS target
  FROM v
),
e AS (
  SELECT r.*, regexp_full_match(key_text, '\s*') AS is_insert, p.product_id IS NOT NULL AS found,
         trim(COALESCE(json_extract_string(payload, '$.selling_price'), '')) AS price_text, trim(COALESCE(json_extract_string(payload, '$.stock_quantity'), '')) AS stock_text,
         COALESCE(json_extract_string(payload, '$.supplier_id'), '') AS supplier_text
  FROM r LEFT JOIN products p ON p.product_id = r.target
),
x AS (
  SELECT e.*,
         CASE WHEN regexp_full_match(price_text, '[+-]?([0-9]{1,15}(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(price_text AS DECIMAL(30,10)) END AS price,
         CASE WHEN regexp_full_match(stock_text, '[+-]?[0-9]{1,18}') THEN TRY_CAST(stock_text AS BIGINT) END AS stock,
         CASE WHEN regexp_full_match(trim(supplier_text), '[+-]?[0-9]{1,18}')
              THEN TRY_CAST(trim(supplier_text) AS BIGINT) END AS supplier_ref
  FROM e
),
d AS (
  SELECT x.*,
         CASE WHEN actor_role IS NULL OR actor_role NOT IN ('employee', 'manager') THEN 'role'
              WHEN NOT is_insert AND NOT found THEN 'not_found'
              WHEN regexp_full_match(COALESCE(json_extract_string(payload, '$.product_name'), ''), '\s*') THEN 'name_required'
              WHEN price IS NULL OR price < 0 OR price >= 100000000 THEN 'price'
              WHEN stock IS NULL OR stock < 0 OR stock > 2147483647 THEN 'stock'
              WHEN NOT regexp_full_match(supplier_text, '\s*') AND s.supplier_id IS NULL THEN 'supplier' END AS reason
  FROM x LEFT JOIN suppliers s ON s.supplier_id = x.supplier_ref
)
SELECT seq,
       CAST(CASE WHEN is_insert THEN CASE WHEN reason IS NULL
                 THEN COALESCE((SELECT max(product_id) FROM products), 0) + seq END
            ELSE target END AS BIGINT) AS product_id,
       is_insert, reason IS NULL AS accepted, reason
FROM d
