SELECT u.purchase_id, CAST(u.total_cost AS DECIMAL(18,2)) AS stored_total,
       CAST(COALESCE(SUM(pl.quantity_purchased * pl.cost_per_unit), 0) AS DECIMAL(18,2)) AS lines_total,
       CAST(u.total_cost - COALESCE(SUM(pl.quantity_purchased * pl.cost_per_unit), 0) AS DECIMAL(18,2)) AS difference,
       u.total_cost = COALESCE(SUM(pl.quantity_purchased * pl.cost_per_unit), 0) AS matches
FROM purchases u LEFT JOIN purchase_lines pl ON pl.purchase_id = u.purchase_id
GROUP BY u.purchase_id, u.total_cost
