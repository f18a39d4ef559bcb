-- Outcome per request of the delete customers job.
WITH f AS (SELECT DISTINCT ON (seq) * FROM form_submissions WHERE form = 'customer_delete'),
v AS (SELECT * FROM f WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
r AS (
  SELECT seq, actor_id, actor_role, payload,
         CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.customer_id')), '[+-]?[0-9]{1,18}') THEN CAST(trim(json_extract_string(payload, '$.customer_id')) AS BIGINT) END AS customer_id
  FROM v
),
s AS (
  SELECT r.seq, r.customer_id,
         CASE WHEN actor_role IS NULL OR actor_role NOT IN ('employee', 'manager') THEN 'role'
              WHEN c.customer_id IS NULL THEN 'not_found' END AS static
  FROM r LEFT JOIN customers c ON c.customer_id = r.customer_id
),
fe AS (SELECT customer_id, min(seq) AS first_seq FROM s WHERE static IS NULL GROUP BY customer_id),
d AS (
  SELECT s.seq, s.customer_id, COALESCE(static, CASE WHEN fe.first_seq < s.seq THEN 'not_found' END) AS reason
  FROM s LEFT JOIN fe ON fe.customer_id = s.customer_id
)
SELECT seq, customer_id, reason IS NULL AS accepted, reason,
       CAST(CASE WHEN reason IS NULL THEN (SELECT COUNT(*) FROM sales_orders o WHERE o.customer_id = d.customer_id) END
            AS BIGINT) AS orders_detached
FROM d
