-- Checkout payment fields as of 2026-01-01.
WITH f AS (
  SELECT DISTINCT ON (seq) seq, actor_id, payload FROM form_submissions
  WHERE form = 'checkout' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
), v AS (
  SELECT seq, actor_id,
         COALESCE(json_extract_string(payload, '$.payment_method'), '') AS m,
         COALESCE(json_extract_string(payload, '$.card_number'), '') AS cn,
         COALESCE(json_extract_string(payload, '$.card_expiry'), '') AS ce,
         COALESCE(json_extract_string(payload, '$.card_cvv'), '') AS cv,
         COALESCE(json_extract_string(payload, '$.card_name'), '') AS nm,
         COALESCE(json_extract_string(payload, '$.bank_name'), '') AS bn,
         COALESCE(json_extract_string(payload, '$.account_number'), '') AS an,
         COALESCE(json_extract_string(payload, '$.epayment_provider'), '') AS ep
  FROM f
)
SELECT seq, actor_id, m AS payment_method,
  CASE WHEN m = '' THEN 'method_required'
       WHEN m = 'Card' AND NOT regexp_matches(replace(cn, ' ', ''), '^\p{Nd}{16}$') THEN 'card_number'
       WHEN m = 'Card' AND NOT (regexp_matches(ce, '^[0-9]{2}/[0-9]{2}$')
            AND CAST(substr(ce, 1, 2) AS INTEGER) BETWEEN 1 AND 12
            AND (2000 + CAST(substr(ce, 4, 2) AS INTEGER)) * 12 + CAST(substr(ce, 1, 2) AS INTEGER) - (2026 * 12 + 1)
                BETWEEN 0 AND 60) THEN 'card_expiry'
       WHEN m = 'Card' AND NOT regexp_matches(cv, '^\p{Nd}{3}$') THEN 'card_cvv'
       WHEN m = 'Card' AND (regexp_matches(nm, '^\s*$') OR NOT regexp_matches(replace(nm, ' ', ''), '^\p{L}+$')) THEN 'card_name'
       WHEN m = 'Bank Transfer' AND (regexp_matches(bn, '^\s*$') OR regexp_matches(replace(bn, ' ', ''), '^\p{Nd}+$')) THEN 'bank_name'
       WHEN m = 'Bank Transfer' AND NOT regexp_matches(regexp_replace(an, '[ -]', '', 'g'), '^\p{Nd}+$') THEN 'account_number'
       WHEN m = 'E-payment' AND ep = '' THEN 'provider'
  END AS reason
FROM v
