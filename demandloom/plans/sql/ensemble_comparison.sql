WITH models AS (
    SELECT ['gbt', 'seasonal', 'multi', 'equal', 'inverse_mape', 'gbt_multi', 'optimised'] AS names
),
scored AS (
    SELECT replace(forecast_name, '_pred', '') AS model, actual, forecast
    FROM $blended_forecasts UNPIVOT (forecast FOR forecast_name IN (COLUMNS('_pred')))
),
compared AS (
    SELECT * REPLACE (coalesce(n_rows, 0) AS n_rows), mape <= min(mape) OVER () + 1e-9 AS is_close
    FROM (SELECT unnest(names) AS model, unnest(range(1, 8))::INT AS list_no FROM models)
    LEFT JOIN $grouped_accuracy USING (model)
)
SELECT
    model,
    list_no,
    list_no > 3 AS is_blend,
    n_rows, mape, mae, rmse,
    list_no IS NOT DISTINCT FROM min(list_no) FILTER (is_close) OVER () AS is_best
FROM compared
