-- Outcome per request of the cancel orders job.
WITH f AS (SELECT DISTINCT ON (seq) * FROM form_submissions WHERE form = 'cancel_order'),
v AS (SELECT * FROM f WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
r AS (
  SELECT seq, actor_id, actor_role, payload,
         CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.order_id')), '[+-]?[0-9]{1,18}') THEN CAST(trim(json_extract_string(payload, '$.order_id')) AS BIGINT) END AS order_id
  FROM v
),
s AS (
  SELECT r.seq, r.order_id, o.status,
         CASE WHEN actor_role IS DISTINCT FROM 'customer' THEN 'role'
              WHEN o.order_id IS NULL THEN 'not_found'
              WHEN o.customer_id IS DISTINCT FROM r.actor_id THEN 'not_owner' END AS static
  FROM r LEFT JOIN sales_orders o ON o.order_id = r.order_id
),
fe AS (SELECT order_id, min(seq) AS first_seq FROM s WHERE static IS NULL AND status IN ('Pending', 'Processing')
       GROUP BY order_id),
d AS (
  SELECT s.*, COALESCE(static, CASE WHEN fe.first_seq IS DISTINCT FROM s.seq THEN 'status' END) AS reason
  FROM s LEFT JOIN fe ON fe.order_id = s.order_id
)
SELECT seq, order_id, reason IS NULL AS accepted, reason FROM d
