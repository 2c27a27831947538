SELECT
    demand_date,
    sku_id,
    warehouse,
    demand_units,
    avg(demand_units) OVER (PARTITION BY sku_id, warehouse ORDER BY demand_date ROWS 6 PRECEDING)
        AS rolling_7d
FROM $viewed_days
