WITH current_reports AS (
    SELECT *
    FROM $winning_reports
    QUALIFY demand_date = max(demand_date) OVER (PARTITION BY sku_id, warehouse)
)
SELECT
    sku_id, warehouse, r.demand_date, r.inventory_level, r.stockout_units,
    reorder_point, reorder_qty
FROM current_reports AS r
JOIN $latest_panel_rows USING (sku_id, warehouse)
WHERE r.inventory_level <= reorder_point
