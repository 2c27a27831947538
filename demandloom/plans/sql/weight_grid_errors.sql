-- Each day's percentage error under each share of the tree model, in steps of 0.01.
SELECT
    sku_id,
    is_test,
    step / 100 AS gbt_weight,
    100 * abs(actual - gbt_weight * gbt_pred - (1 - gbt_weight) * seasonal_pred) / actual AS miss
FROM $blend_weeks, range(101) AS steps (step)
WHERE actual > 0
