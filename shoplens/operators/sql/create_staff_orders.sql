-- Outcome per staff order form: pairs up to the shorter list, kept lines priced now.
WITH f AS (SELECT DISTINCT ON (seq) * FROM form_submissions WHERE form = 'staff_order'),
v AS (SELECT * FROM f WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END),
r AS (
  SELECT seq, actor_role, payload,
         least(COALESCE(json_array_length(payload, '$.product_ids'), 0),
               COALESCE(json_array_length(payload, '$.quantities'), 0)) AS n
  FROM v
),
idx AS (SELECT seq, payload, unnest(range(0, CAST(n AS BIGINT))) AS i FROM r WHERE n > 0),
pairs AS (
  SELECT seq, i,
         trim(json_extract_string(payload, '$.product_ids[' || i || ']')) AS p,
         trim(json_extract_string(payload, '$.quantities[' || i || ']')) AS q
  FROM idx
),
kept AS (
  SELECT pairs.seq, CAST(pairs.q AS BIGINT) AS qty, pr.selling_price
  FROM pairs JOIN products pr
    ON regexp_full_match(pairs.p, '[+-]?[0-9]{1,18}') AND pr.product_id = CAST(pairs.p AS BIGINT)
  WHERE regexp_full_match(pairs.q, '[+-]?[0-9]{1,18}') AND CAST(pairs.q AS BIGINT) BETWEEN 1 AND 2147483647
),
totals AS (
  SELECT seq, COUNT(*) AS line_count, SUM(qty * selling_price) AS total FROM kept GROUP BY seq
),
d AS (
  SELECT r.seq, t.line_count, t.total,
         CASE WHEN actor_role IS NULL OR actor_role NOT IN ('employee', 'manager') THEN 'role'
              WHEN r.n = 0 THEN 'no_lines'
              WHEN EXISTS (SELECT 1 FROM pairs WHERE pairs.seq = r.seq AND pairs.q = '') THEN 'blank_quantity'
              WHEN COALESCE(t.total, 0) = 0 THEN 'zero_total' END AS reason
  FROM r LEFT JOIN totals t ON t.seq = r.seq
)
SELECT seq, reason IS NULL AS accepted, reason,
       CAST(CASE WHEN reason IS NULL THEN line_count END AS INTEGER) AS line_count,
       CAST(CASE WHEN reason IS NULL THEN total END AS DECIMAL(18,2)) AS order_total,
       CAST(CASE WHEN reason IS NULL THEN COALESCE((SELECT max(order_id) FROM sales_orders), 0) + seq END AS BIGINT)
         AS order_id
FROM d
