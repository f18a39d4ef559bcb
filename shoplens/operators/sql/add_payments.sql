-- Outcome per request of the add payments job (as of 2026-01-01).
WITH f AS (SELECT DISTINCT ON (seq) * FROM form_submissions WHERE form = 'add_payment'),
v AS (SELECT * FROM f WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
r AS (
  SELECT seq, actor_id, actor_role, payload,
         COALESCE(json_extract_string(payload, '$.order_id'), '') AS key_text,
         CASE WHEN regexp_full_match(trim(json_extract_string(payload, '$.order_id')), '[+-]?[0-9]{1,18}')
              THEN CAST(trim(json_extract_string(payload, '$.order_id')) AS BIGINT) END AS target
  FROM v
),
e AS (
  SELECT r.*, o.order_id IS NOT NULL AS found, o.customer_id AS owner,
         trim(COALESCE(json_extract_string(payload, '$.amount'), '')) AS amount_text, COALESCE(json_extract_string(payload, '$.method'), '') AS method, trim(COALESCE(json_extract_string(payload, '$.payment_date'), '')) AS date_text
  FROM r LEFT JOIN sales_orders o ON o.order_id = r.target
),
x AS (
  SELECT *,
         CASE WHEN regexp_full_match(amount_text, '[+-]?([0-9]{1,15}(\.[0-9]{0,2})?|\.[0-9]{1,2})')
              THEN TRY_CAST(regexp_replace(amount_text, '^[+]', '') AS DECIMAL(18,2)) END AS amount,
         CASE WHEN date_text = '' THEN DATE '2026-01-01'
              WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(date_text AS DATE) END
           AS pay_date
  FROM e
),
d AS (
  SELECT *,
         CASE WHEN actor_role IS DISTINCT FROM 'customer' THEN 'role'
              WHEN NOT found THEN 'not_found'
              WHEN owner IS NULL OR owner IS DISTINCT FROM actor_id THEN 'not_owner'
              WHEN amount IS NULL OR amount <= 0 OR amount >= 100000000 THEN 'amount'
              WHEN regexp_full_match(method, '\s*') THEN 'method'
              WHEN pay_date IS NULL THEN 'date' END AS reason
  FROM x
)
SELECT seq, target AS order_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN amount END AS amount,
       CASE WHEN reason IS NULL THEN pay_date END AS payment_date,
       CAST(CASE WHEN reason IS NULL THEN COALESCE((SELECT max(payment_id) FROM payments), 0) + seq END AS BIGINT)
         AS payment_id
FROM d
