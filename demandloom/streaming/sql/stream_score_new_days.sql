WITH streamed AS $stream_csv_drops,
panel AS (
    (FROM $panel_days ANTI JOIN streamed USING (demand_date, sku_id, warehouse))
    UNION ALL BY NAME
    (FROM streamed)
),
features AS (FROM $panel_features WHERE line_id IS NOT NULL)
SELECT
    demand_date,
    sku_id,
    warehouse,
    line_id,
    demand_units AS actual,
    predicted,
    100 * abs(actual - predicted) / nullif(actual, 0) AS error_pct
FROM features
JOIN $panel_forecasts USING (demand_date, sku_id, warehouse)
