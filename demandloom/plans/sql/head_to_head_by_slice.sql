WITH sliced AS (
    SELECT
        unnest(['all', 'sku', 'category', 'warehouse']) AS level,
        unnest(['all', sku_id, coalesce(category, 'unknown'), warehouse]) AS slice,
        unnest([NULL, product_name, NULL, NULL]) AS product_name,
        actual,
        abs(actual - gbt_pred) AS gbt_miss,
        abs(actual - seasonal_pred) AS seasonal_miss
    FROM $archived_forecasts
    LEFT JOIN products USING (sku_id)
    WHERE actual + gbt_pred + seasonal_pred IS NOT NULL
    UNION ALL
    SELECT 'all', 'all', NULL, NULL, NULL, NULL
)
SELECT
    level,
    slice,
    product_name,
    count(actual) AS n_rows,
    100 * avg(gbt_miss / actual) FILTER (actual > 0) AS gbt_mape,
    avg(gbt_miss) AS gbt_mae,
    sqrt(avg(gbt_miss * gbt_miss)) AS gbt_rmse,
    100 * avg(seasonal_miss / actual) FILTER (actual > 0) AS seasonal_mape,
    avg(seasonal_miss) AS seasonal_mae,
    sqrt(avg(seasonal_miss * seasonal_miss)) AS seasonal_rmse,
    if(seasonal_mape - gbt_mape > 1e-9, 'gbt', 'seasonal') AS winner
FROM sliced
GROUP BY level, slice, product_name
