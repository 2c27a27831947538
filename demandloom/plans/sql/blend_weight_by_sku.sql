WITH best_weights AS (
    SELECT
        sku_id,
        count(*) FILTER (NOT is_test) AS n_validation,
        count(*) FILTER (is_test) AS n_test,
        gbt_weight,
        avg(miss) FILTER (NOT is_test) AS validation_mape,
        avg(miss) FILTER (is_test) AS test_mape
    FROM $weight_grid_errors
    GROUP BY sku_id, gbt_weight
    QUALIFY validation_mape <= min(validation_mape) OVER (PARTITION BY sku_id) + 1e-9
)
SELECT * FROM best_weights QUALIFY gbt_weight = min(gbt_weight) OVER (PARTITION BY sku_id)
