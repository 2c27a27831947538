WITH scored AS (
    SELECT unnest(['multi', 'gbt']) AS model, actual, unnest([multi_pred, gbt_pred]) AS forecast
    FROM $archived_forecasts
    JOIN (SELECT DISTINCT * FROM week_forecasts) USING (demand_date, sku_id, warehouse)
    WHERE age < 7 AND gbt_pred + multi_pred IS NOT NULL
)
SELECT
    * REPLACE (coalesce(n_rows, 0) AS n_rows),
    model = if(sum(if(model = 'gbt', mape, -mape)) OVER () > 1e-9, 'multi', 'gbt') AS is_winner
FROM (VALUES ('multi', '7-step'), ('gbt', '1-step')) AS models (model, regime)
LEFT JOIN $grouped_accuracy USING (model)
