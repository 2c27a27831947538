WITH scored AS (
    SELECT s.*, product_name, promotion
    FROM $score_saved_model AS s
    JOIN $panel_days USING (demand_date, sku_id, warehouse)
),
overlay AS (
    SELECT DISTINCT demand_date, sku_id, warehouse, multi_pred, true AS listed FROM week_forecasts
),
days AS (FROM scored FULL JOIN overlay USING (demand_date, sku_id, warehouse))
SELECT
    demand_date,
    sku_id,
    warehouse,
    arg_min(product_name, demand_date) FILTER (predicted IS NOT NULL) OVER () AS product_name,
    actual,
    predicted,
    actual - predicted AS error,
    error_pct,
    CASE WHEN actual >= predicted THEN 'under' WHEN actual < predicted THEN 'over' END AS direction,
    promotion,
    listed IS NOT NULL AS in_overlay,
    multi_pred,
    avg(error_pct) FILTER (actual > 0) OVER () AS mape,
    avg(abs(actual - predicted)) OVER () AS mae,
    avg(actual) OVER () AS avg_actual,
    avg(predicted) FILTER (actual IS NOT NULL) OVER () AS avg_predicted,
    avg(actual - predicted) OVER () AS mean_error
FROM days
SEMI JOIN (SELECT sku_id, warehouse FROM scored ORDER BY ALL LIMIT 1) USING (sku_id, warehouse)
