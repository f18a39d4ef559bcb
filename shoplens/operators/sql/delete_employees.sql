-- Outcome per request of the delete employees job.
WITH f AS (SELECT DISTINCT ON (seq) * FROM form_submissions WHERE form = 'employee_delete'),
v AS (SELECT * FROM f WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
r AS (
  SELECT seq, actor_id, actor_role, payload,
         CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.employee_id')), '[+-]?[0-9]{1,18}') THEN CAST(trim(json_extract_string(payload, '$.employee_id')) AS BIGINT) END AS employee_id
  FROM v
),
s AS (
  SELECT r.seq, r.employee_id,
         CASE WHEN actor_role IS DISTINCT FROM 'manager' THEN 'role'
              WHEN e.employee_id IS NULL THEN 'not_found' END AS static,
         (SELECT COUNT(*) FROM sales_orders o WHERE o.employee_id = r.employee_id) AS uses
  FROM r LEFT JOIN employees e ON e.employee_id = r.employee_id
),
fe AS (SELECT employee_id, min(seq) AS first_seq FROM s WHERE static IS NULL AND uses = 0 GROUP BY employee_id),
d AS (
  SELECT s.seq, s.employee_id,
         COALESCE(static, CASE WHEN fe.first_seq < s.seq THEN 'not_found' END,
                  CASE WHEN uses > 0 THEN 'in_use' END) AS reason
  FROM s LEFT JOIN fe ON fe.employee_id = s.employee_id
)
SELECT seq, employee_id, reason IS NULL AS accepted, reason,
       CAST(CASE WHEN reason IS NULL THEN (SELECT COUNT(*) FROM deliveries x WHERE x.employee_id = d.employee_id) END
            AS BIGINT) AS deliveries_cleared,
       CAST(CASE WHEN reason IS NULL THEN (SELECT COUNT(*) FROM purchases u WHERE u.received_by = d.employee_id) END
            AS BIGINT) AS purchases_reopened
FROM d
