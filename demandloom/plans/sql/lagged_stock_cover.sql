SELECT
    demand_date,
    sku_id,
    warehouse,
    stock_cover_7d,
    round_even(10000 * inventory_lag_1d / nullif(round(100 * demand_roll_mean_7d), 0), 0) / 100
        AS lagged_cover_7d
FROM $build_feature_table
