SELECT
    sku_id,
    warehouse,
    count(*) AS n_rows,
    100 * avg(abs(actual - gbt_pred) / actual) FILTER (actual > 0) AS mape,
    avg(abs(actual - gbt_pred)) AS mae,
    avg(actual) AS avg_actual,
    avg(gbt_pred) AS avg_predicted,
    avg(actual - gbt_pred) AS mean_error
FROM $archived_forecasts
WHERE actual IS NOT NULL AND gbt_pred IS NOT NULL
GROUP BY sku_id, warehouse
