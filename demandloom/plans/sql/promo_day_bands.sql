SELECT
    demand_date,
    sku_id,
    warehouse,
    demand_units,
    demand_date - INTERVAL 12 HOUR AS band_start,
    demand_date + INTERVAL 12 HOUR AS band_end
FROM $panel_days
WHERE promotion = 1
