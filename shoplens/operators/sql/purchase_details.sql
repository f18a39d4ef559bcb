SELECT u.purchase_id, u.purchase_date, s.supplier_name, e.first_name || ' ' || e.last_name AS receiver_name,
       u.total_cost,
       CAST(COALESCE((SELECT SUM(pl.quantity_purchased * pl.cost_per_unit) FROM purchase_lines pl
                      WHERE pl.purchase_id = u.purchase_id), 0) AS DECIMAL(18,2)) AS lines_total,
       u.received_by IS NULL AS can_receive,
       COALESCE((SELECT list({'purchase_line_id': pl.purchase_line_id, 'product_id': pl.product_id,
                              'product_name': p.product_name, 'quantity_purchased': pl.quantity_purchased,
                              'cost_per_unit': pl.cost_per_unit, 'amount': pl.quantity_purchased * pl.cost_per_unit}
                             ORDER BY p.product_name ASC NULLS LAST, pl.purchase_line_id)
                 FROM purchase_lines pl LEFT JOIN products p ON p.product_id = pl.product_id
                 WHERE pl.purchase_id = u.purchase_id), []) AS lines
FROM purchases u
LEFT JOIN suppliers s ON s.supplier_id = u.supplier_id
LEFT JOIN employees e ON e.employee_id = u.received_by
