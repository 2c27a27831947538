WITH compared AS MATERIALIZED $ensemble_comparison,
best_singles AS (
    SELECT * FROM compared WHERE NOT is_blend QUALIFY mape <= min(mape) OVER () + 1e-9
),
chosen AS (
    SELECT (SELECT arg_min(model, list_no) FROM best_singles) AS best_single, model AS winner
    FROM compared
    WHERE is_best
),
misses AS (
    SELECT
        sku_id,
        replace(forecast_name, '_pred', '') AS model,
        if(actual > 0, 100 * abs(actual - forecast) / actual, NULL) AS miss
    FROM $blended_forecasts UNPIVOT (forecast FOR forecast_name IN (COLUMNS('_pred')))
)
SELECT
    sku_id,
    product_name,
    best_single,
    winner,
    avg(miss) FILTER (model = best_single) AS single_mape,
    avg(miss) FILTER (model = winner) AS winner_mape,
    single_mape - winner_mape AS gain_points
FROM (SELECT * FROM misses, chosen)
LEFT JOIN products USING (sku_id)
GROUP BY sku_id, product_name, best_single, winner
