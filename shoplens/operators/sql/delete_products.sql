-- Outcome per request of the delete products job.
WITH f AS (SELECT DISTINCT ON (seq) * FROM form_submissions WHERE form = 'product_delete'),
v AS (SELECT * FROM f WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
r AS (
  SELECT seq, actor_id, actor_role, payload,
         CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.product_id')), '[+-]?[0-9]{1,18}') THEN CAST(trim(json_extract_string(payload, '$.product_id')) AS BIGINT) END AS product_id
  FROM v
),
s AS (
  SELECT r.seq, r.product_id, p.product_id IS NOT NULL AS found,
         CASE WHEN actor_role IS DISTINCT FROM 'manager' THEN 'role'
              WHEN p.product_id IS NULL THEN 'not_found' END AS static,
         (SELECT COUNT(*) FROM order_lines l WHERE l.product_id = r.product_id) AS uses
  FROM r LEFT JOIN products p ON p.product_id = r.product_id
),
fe AS (SELECT product_id, min(seq) AS first_seq FROM s WHERE static IS NULL AND uses = 0 GROUP BY product_id),
d AS (
  SELECT s.*, COALESCE(static, CASE WHEN fe.first_seq < s.seq THEN 'not_found' END,
                       CASE WHEN uses > 0 THEN 'in_use' END) AS reason
  FROM s LEFT JOIN fe ON fe.product_id = s.product_id
)
SELECT seq, product_id, reason IS NULL AS accepted, reason,
       CAST(CASE WHEN found AND (reason IS NULL OR reason <> 'not_found')
                 THEN CASE WHEN reason IS NULL THEN 0 ELSE uses END END AS BIGINT) AS order_lines_using
FROM d
