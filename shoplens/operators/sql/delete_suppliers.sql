-- Outcome per request of the delete suppliers job.
WITH f AS (SELECT DISTINCT ON (seq) * FROM form_submissions WHERE form = 'supplier_delete'),
v AS (SELECT * FROM f WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
r AS (
  SELECT seq, actor_id, actor_role, payload,
         CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.supplier_id')), '[+-]?[0-9]{1,18}') THEN CAST(trim(json_extract_string(payload, '$.supplier_id')) AS BIGINT) END AS supplier_id
  FROM v
),
s AS (
  SELECT r.seq, r.supplier_id,
         CASE WHEN actor_role IS DISTINCT FROM 'manager' THEN 'role'
              WHEN x.supplier_id IS NULL THEN 'not_found' END AS static
  FROM r LEFT JOIN suppliers x ON x.supplier_id = r.supplier_id
),
fe AS (SELECT supplier_id, min(seq) AS first_seq FROM s WHERE static IS NULL GROUP BY supplier_id),
d AS (
  SELECT s.seq, s.supplier_id, COALESCE(static, CASE WHEN fe.first_seq < s.seq THEN 'not_found' END) AS reason
  FROM s LEFT JOIN fe ON fe.supplier_id = s.supplier_id
)
SELECT seq, supplier_id, reason IS NULL AS accepted, reason,
       CAST(CASE WHEN reason IS NULL THEN (SELECT COUNT(*) FROM products p WHERE p.supplier_id = d.supplier_id) END
            AS BIGINT) AS products_detached,
       CAST(CASE WHEN reason IS NULL THEN (SELECT COUNT(*) FROM purchases u WHERE u.supplier_id = d.supplier_id) END
            AS BIGINT) AS purchases_detached
FROM d
