-- Outcome per request of the claim deliveries job.
WITH f AS (SELECT DISTINCT ON (seq) * FROM form_submissions WHERE form = 'claim_delivery'),
v AS (SELECT * FROM f WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
r AS (
  SELECT seq, actor_id, actor_role, payload,
         CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.order_id')), '[+-]?[0-9]{1,18}') THEN CAST(trim(json_extract_string(payload, '$.order_id')) AS BIGINT) END AS order_id
  FROM v
),
s AS (
  SELECT r.seq, r.order_id,
         x.employee_id IS NOT NULL AND x.employee_id IS DISTINCT FROM r.actor_id AS taken,
         CASE WHEN actor_role IS DISTINCT FROM 'delivery_staff' THEN 'role'
              WHEN o.order_id IS NULL THEN 'not_found'
              WHEN o.status IS DISTINCT FROM 'Ready to Deliver' THEN 'status' END AS static
  FROM r LEFT JOIN sales_orders o ON o.order_id = r.order_id
  LEFT JOIN deliveries x ON x.order_id = r.order_id
),
fe AS (SELECT order_id, min(seq) AS first_seq FROM s WHERE static IS NULL AND NOT taken GROUP BY order_id),
d AS (
  SELECT s.*, COALESCE(static, CASE WHEN fe.first_seq < s.seq THEN 'status' END,
                       CASE WHEN taken THEN 'taken' END) AS reason
  FROM s LEFT JOIN fe ON fe.order_id = s.order_id
)
SELECT seq, order_id, reason IS NULL AS accepted, reason FROM d
