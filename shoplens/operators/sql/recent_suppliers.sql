-- Suppliers bought from on or after 2025-12-31 minus 30 days.
SELECT s.supplier_id, s.supplier_name, CAST(COUNT(*) AS BIGINT) AS purchase_count,
       MAX(u.purchase_date) AS last_purchase_date
FROM purchases u JOIN suppliers s ON s.supplier_id = u.supplier_id
WHERE u.purchase_date >= DATE '2025-12-31' - INTERVAL 30 DAY
GROUP BY s.supplier_id, s.supplier_name
