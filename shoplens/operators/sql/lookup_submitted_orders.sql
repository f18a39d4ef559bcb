WITH keys AS (
  SELECT DISTINCT TRY_CAST(trim(json_extract_string(payload, '$.order_id')) AS BIGINT) AS order_id
  FROM form_submissions
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND regexp_matches(trim(json_extract_string(payload, '$.order_id')), '^[+-]?[0-9]+$')
)
SELECT * FROM sales_orders WHERE order_id IN (SELECT order_id FROM keys)
