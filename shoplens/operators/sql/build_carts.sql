WITH ev AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ts, seq) AS rn
  FROM (SELECT DISTINCT ON (seq) * FROM cart_events)
), resets AS (
  SELECT customer_id, max(rn) AS cut FROM ev WHERE action IN ('checked_out', 'logout') GROUP BY customer_id
), removes AS (
  SELECT customer_id, product_id, max(rn) AS cut FROM ev WHERE action = 'remove' AND product_id IS NOT NULL
  GROUP BY customer_id, product_id
)
SELECT a.customer_id, a.product_id, CAST(SUM(COALESCE(a.quantity, 1)) AS BIGINT) AS quantity
FROM ev a
LEFT JOIN resets r ON r.customer_id = a.customer_id
LEFT JOIN removes m ON m.customer_id = a.customer_id AND m.product_id = a.product_id
WHERE a.action = 'add' AND a.product_id IS NOT NULL AND COALESCE(a.quantity, 1) >= 1
  AND a.rn > COALESCE(r.cut, 0) AND a.rn > COALESCE(m.cut, 0)
GROUP BY a.customer_id, a.product_id
HAVING SUM(COALESCE(a.quantity, 1)) >= 1
