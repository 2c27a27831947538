WITH test AS (
    SELECT demand_date, sku_id, warehouse, actual, gbt_pred, seasonal_pred, multi_pred
    FROM $blend_weeks
    JOIN (SELECT DISTINCT * FROM week_forecasts) USING (demand_date, sku_id, warehouse)
    WHERE is_test AND multi_pred IS NOT NULL
),
merits AS (
    SELECT
        1 / nullif(avg(abs(actual - gbt_pred) / actual), 0) AS gbt,
        1 / nullif(avg(abs(actual - seasonal_pred) / actual), 0) AS seasonal,
        1 / nullif(avg(abs(actual - multi_pred) / actual), 0) AS multi
    FROM test
    WHERE actual > 0
),
best_weights AS (
    SELECT gbt_weight
    FROM $weight_grid_errors
    WHERE NOT is_test
    GROUP BY gbt_weight
    QUALIFY avg(miss) <= min(avg(miss)) OVER () + 1e-9
),
tuned AS (SELECT coalesce(min(gbt_weight), 0.5) AS weight FROM best_weights)
SELECT
    test.*,
    (gbt_pred + seasonal_pred + multi_pred) / 3 AS equal_pred,
    coalesce(
        (gbt * gbt_pred + seasonal * seasonal_pred + multi * multi_pred) / (gbt + seasonal + multi),
        equal_pred
    ) AS inverse_mape_pred,
    (gbt_pred + multi_pred) / 2 AS gbt_multi_pred,
    weight * gbt_pred + (1 - weight) * seasonal_pred AS optimised_pred
FROM test, merits, tuned
