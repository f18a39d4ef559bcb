WITH ev AS (
  SELECT *, COALESCE(SUM(CAST(action IN ('checked_out', 'logout') AS BIGINT)) OVER (
    PARTITION BY customer_id ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cart,
    row_number() OVER (PARTITION BY customer_id ORDER BY ts, seq) AS rn
  FROM (SELECT DISTINCT ON (seq) * FROM cart_events)
), adds AS (
  SELECT *, COALESCE(quantity, 1) AS q FROM ev
  WHERE action = 'add' AND product_id IS NOT NULL AND COALESCE(quantity, 1) >= 1
), held AS (
  SELECT a.customer_id, a.cart, a.product_id, SUM(a.q) AS q FROM adds a
  WHERE NOT EXISTS (SELECT 1 FROM ev r WHERE r.action = 'remove' AND r.customer_id = a.customer_id
                    AND r.cart = a.cart AND r.product_id = a.product_id AND r.rn > a.rn)
  GROUP BY ALL
), firsts AS (
  SELECT customer_id, cart, arg_min(seq, rn) AS first_seq, arg_min(ts, rn) AS started_at FROM adds GROUP BY ALL
)
SELECT h.customer_id, f.first_seq, f.started_at, e.ts AS ended_at,
  CASE e.action WHEN 'checked_out' THEN 'bought' WHEN 'logout' THEN 'abandoned' ELSE 'open' END AS outcome,
  COUNT(*) AS lines, CAST(SUM(h.q) AS BIGINT) AS units,
  CAST(COALESCE(SUM(h.q * p.selling_price), 0) AS DECIMAL(38, 2)) AS value
FROM held h
JOIN firsts f ON f.customer_id = h.customer_id AND f.cart = h.cart
LEFT JOIN ev e ON e.customer_id = h.customer_id AND e.cart = h.cart AND e.action IN ('checked_out', 'logout')
LEFT JOIN products p ON p.product_id = h.product_id
GROUP BY h.customer_id, f.first_seq, f.started_at, e.ts, e.action
