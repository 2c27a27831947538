SELECT
    demand_date,
    sku_id,
    warehouse,
    row_number() OVER (PARTITION BY sku_id, warehouse ORDER BY demand_date)::INT AS step,
    actual,
    gbt_pred AS predicted,
    actual - gbt_pred AS error,
    100 * abs(error) / nullif(actual, 0) AS error_pct,
    CASE WHEN error >= 0 THEN 'under' WHEN error < 0 THEN 'over' END AS direction
FROM $archived_forecasts
