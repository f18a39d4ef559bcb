-- Outcome per request of the delete purchases job.
WITH f AS (SELECT DISTINCT ON (seq) * FROM form_submissions WHERE form = 'delete_purchase'),
v AS (SELECT * FROM f WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
r AS (
  SELECT seq, actor_id, actor_role, payload,
         CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.purchase_id')), '[+-]?[0-9]{1,18}') THEN CAST(trim(json_extract_string(payload, '$.purchase_id')) AS BIGINT) END AS purchase_id
  FROM v
),
s AS (
  SELECT r.seq, r.purchase_id, u.received_by,
         CASE WHEN actor_role IS DISTINCT FROM 'manager' THEN 'role'
              WHEN u.purchase_id IS NULL THEN 'not_found' END AS static
  FROM r LEFT JOIN purchases u ON u.purchase_id = r.purchase_id
),
fe AS (SELECT purchase_id, min(seq) AS first_seq FROM s WHERE static IS NULL AND received_by IS NULL
       GROUP BY purchase_id),
d AS (
  SELECT s.*, COALESCE(static, CASE WHEN fe.first_seq < s.seq THEN 'not_found' END,
                       CASE WHEN received_by IS NOT NULL THEN 'received' END) AS reason
  FROM s LEFT JOIN fe ON fe.purchase_id = s.purchase_id
)
SELECT seq, purchase_id, reason IS NULL AS accepted, reason,
       CAST(CASE WHEN reason IS NULL THEN (SELECT COUNT(*) FROM purchase_lines pl WHERE pl.purchase_id = d.purchase_id)
            END AS BIGINT) AS lines_removed
FROM d
