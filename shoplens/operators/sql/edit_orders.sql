-- Outcome per request of the edit orders job.
WITH f AS (SELECT DISTINCT ON (seq) * FROM form_submissions WHERE form = 'order_edit'),
v AS (SELECT * FROM f WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
r AS (
  SELECT seq, actor_id, actor_role, payload,
         CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.order_id')), '[+-]?[0-9]{1,18}') THEN CAST(trim(json_extract_string(payload, '$.order_id')) AS BIGINT) END AS order_id,
         CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.customer_id')), '[+-]?[0-9]{1,18}') THEN CAST(trim(json_extract_string(payload, '$.customer_id')) AS BIGINT) END AS customer_ref,
         CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.employee_id')), '[+-]?[0-9]{1,18}') THEN CAST(trim(json_extract_string(payload, '$.employee_id')) AS BIGINT) END AS employee_ref
  FROM v
),
d AS (
  SELECT r.seq, r.order_id,
         CASE WHEN actor_role IS NULL OR actor_role NOT IN ('employee', 'manager') THEN 'role'
              WHEN o.order_id IS NULL THEN 'not_found'
              WHEN c.customer_id IS NULL THEN 'customer'
              WHEN NOT regexp_full_match(COALESCE(json_extract_string(payload, '$.employee_id'), ''), '\s*')
                   AND e.employee_id IS NULL THEN 'employee'
              WHEN NOT regexp_full_match(COALESCE(json_extract_string(payload, '$.order_date'), ''),
                                         '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   OR TRY_CAST(json_extract_string(payload, '$.order_date') AS DATE) IS NULL THEN 'date'
              WHEN COALESCE(json_extract_string(payload, '$.status'), '') NOT IN
                   ('Pending', 'Processing', 'Ready to Deliver', 'Scheduled for Delivery', 'Completed', 'Cancelled')
                   THEN 'bad_status' END AS reason
  FROM r LEFT JOIN sales_orders o ON o.order_id = r.order_id
  LEFT JOIN customers c ON c.customer_id = r.customer_ref
  LEFT JOIN employees e ON e.employee_id = r.employee_ref
)
SELECT seq, order_id, reason IS NULL AS accepted, reason FROM d
