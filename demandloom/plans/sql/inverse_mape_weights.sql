WITH scored AS (
    SELECT
        unnest(['gbt', 'seasonal']) AS model,
        actual,
        unnest([gbt_pred, seasonal_pred]) AS forecast
    FROM $blend_weeks
    WHERE NOT is_test
),
measured AS (
    SELECT 'test' AS basis, model, n_rows, mape FROM $ensemble_comparison WHERE NOT is_blend
    UNION ALL
    SELECT 'validation', model, coalesce(n_rows, 0), mape
    FROM unnest(['gbt', 'seasonal']) AS models (model)
    LEFT JOIN $grouped_accuracy USING (model)
)
SELECT
    *,
    if(
        min(coalesce(mape, 0)) OVER models > 0,
        (1 / mape) / sum(1 / mape) OVER models,
        1 / count(*) OVER models
    ) AS weight
FROM measured
WINDOW models AS (PARTITION BY basis)
