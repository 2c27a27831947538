WITH forecasts AS (
    SELECT
        * REPLACE (coalesce(category, 'unknown') AS category),
        unnest(['gbt', 'seasonal']) AS model,
        unnest([gbt_pred, seasonal_pred]) AS forecast
    FROM $archived_forecasts
    LEFT JOIN products USING (sku_id)
),
scored AS (
    SELECT
        model,
        level,
        if(level = 'category', category, 'all') AS category,
        if(level IN ('sku', 'series'), sku_id, 'all') AS sku_id,
        if(level IN ('warehouse', 'series'), warehouse, 'all') AS warehouse,
        actual,
        forecast
    FROM forecasts, unnest(['all', 'category', 'sku', 'warehouse', 'series']) AS levels (level)
)
SELECT * FROM $grouped_accuracy
