-- Pending purchases whose id or supplier name contains '1'.
SELECT u.purchase_id, u.purchase_date, u.total_cost, u.supplier_id, s.supplier_name, u.received_by,
       e.first_name || ' ' || e.last_name AS receiver_name,
       CAST((SELECT COUNT(*) FROM purchase_lines pl WHERE pl.purchase_id = u.purchase_id) AS BIGINT) AS line_count,
       u.received_by IS NULL AS is_pending
FROM purchases u
LEFT JOIN suppliers s ON s.supplier_id = u.supplier_id
LEFT JOIN employees e ON e.employee_id = u.received_by
WHERE u.received_by IS NULL
  AND (CAST(u.purchase_id AS VARCHAR) ILIKE '%1%' ESCAPE '\' OR s.supplier_name ILIKE '%1%' ESCAPE '\')
