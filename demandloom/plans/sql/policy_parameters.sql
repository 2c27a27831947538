SELECT
    sku_id,
    warehouse,
    lead_time_days,
    reorder_point AS current_point,
    reorder_qty AS current_qty,
    floor(base_demand * demand_scale)::BIGINT AS base_units,
    floor(base_units * lead_time_days * 1.5)::BIGINT AS standard_point,
    30 * base_units AS standard_qty
FROM $latest_panel_rows
JOIN products USING (sku_id)
JOIN warehouses USING (warehouse)
