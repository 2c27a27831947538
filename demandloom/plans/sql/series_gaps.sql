SELECT
    sku_id,
    warehouse,
    demand_date + 1 AS gap_start,
    lead(demand_date) OVER (PARTITION BY sku_id, warehouse ORDER BY demand_date) - 1 AS gap_end,
    (gap_end - demand_date)::INT AS missing_days
FROM $panel_days
QUALIFY missing_days > 0
