-- Sales and receipts since 2025-07-01 replayed onto stock.
WITH mv AS (
  SELECT l.product_id, -l.quantity AS delta FROM order_lines l
  JOIN sales_orders o ON o.order_id = l.order_id AND o.status IS DISTINCT FROM 'Cancelled' AND o.order_date >= DATE '2025-07-01'
  UNION ALL
  SELECT pl.product_id, pl.quantity_purchased FROM purchase_lines pl
  JOIN purchases u ON u.purchase_id = pl.purchase_id AND u.received_by IS NOT NULL AND u.purchase_date >= DATE '2025-07-01'
)
SELECT p.product_id, p.stock_quantity AS stock_before,
       CAST(COALESCE((SELECT SUM(delta) FROM mv WHERE mv.product_id = p.product_id), 0) AS BIGINT) AS net_delta,
       CAST(p.stock_quantity + COALESCE((SELECT SUM(delta) FROM mv WHERE mv.product_id = p.product_id), 0) AS BIGINT)
         AS stock_after
FROM products p
