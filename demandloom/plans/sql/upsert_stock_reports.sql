SELECT
    demand_date,
    sku_id,
    warehouse,
    if(report_id IS NULL, p.demand_units, r.demand_units) AS demand_units,
    if(report_id IS NULL, p.inventory_level, r.inventory_level) AS inventory_level,
    if(report_id IS NULL, p.stockout_units, r.stockout_units) AS stockout_units,
    if(report_id IS NULL, p.promotion, r.promotion) AS promotion,
    report_id,
    CASE
        WHEN report_id IS NULL THEN 'unchanged'
        WHEN p.promotion IS NULL THEN 'inserted'
        WHEN p.demand_units IS DISTINCT FROM r.demand_units
            OR p.inventory_level IS DISTINCT FROM r.inventory_level
            OR p.stockout_units <> r.stockout_units
            OR p.promotion <> r.promotion
            THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM $panel_days AS p
FULL JOIN $winning_reports AS r USING (demand_date, sku_id, warehouse)
