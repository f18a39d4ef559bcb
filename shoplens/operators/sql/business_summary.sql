-- One-row summary of Completed sales.
WITH counted AS (
  SELECT l.product_id, p.category_name, l.quantity, l.quantity * l.price_per_unit AS amt
  FROM order_lines l
  JOIN sales_orders o ON o.order_id = l.order_id AND o.status = 'Completed'
  JOIN products p ON p.product_id = l.product_id
), cat AS (
  SELECT category_name, SUM(amt) AS revenue FROM counted GROUP BY category_name
), prod AS (
  SELECT product_id, SUM(quantity) AS units FROM counted GROUP BY product_id
)
SELECT CAST(COALESCE((SELECT SUM(amt) FROM counted), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(COALESCE((SELECT SUM(quantity) FROM counted), 0) AS BIGINT) AS units,
       CASE WHEN (SELECT COUNT(*) FROM counted) = 0 THEN 'N/A'
            ELSE (SELECT category_name FROM cat ORDER BY revenue DESC, category_name ASC NULLS LAST LIMIT 1) END
         AS top_category,
       CAST((SELECT product_id FROM prod ORDER BY units DESC, product_id LIMIT 1) AS BIGINT) AS top_product_id
