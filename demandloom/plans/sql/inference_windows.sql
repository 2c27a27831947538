WITH placed AS (
    SELECT
        *,
        (demand_date - max(demand_date) OVER () + 7)::INT AS relative_idx,
        (demand_date - min(demand_date) OVER ())::INT AS time_idx
    FROM $build_feature_table
)
SELECT
    demand_date, sku_id, warehouse, relative_idx, time_idx,
    14 AS encoder_length,
    promotion, day_of_week, days_to_year_end,
    if(relative_idx > 0, NULL, coalesce(demand_units, 0))::DOUBLE AS demand_units,
    if(relative_idx > 0, NULL, coalesce(demand_lag_1d, 0))::DOUBLE AS demand_lag_1d,
    if(relative_idx > 0, NULL, coalesce(demand_lag_7d, 0))::DOUBLE AS demand_lag_7d,
    if(relative_idx > 0, NULL, coalesce(demand_roll_mean_7d, 0)) AS demand_roll_mean_7d,
    if(relative_idx > 0, NULL, coalesce(demand_roll_mean_28d, 0)) AS demand_roll_mean_28d,
    if(relative_idx > 0, NULL, coalesce(demand_roll_std_7d, 0)) AS demand_roll_std_7d,
    if(relative_idx > 0, NULL, coalesce(demand_momentum, 0)) AS demand_momentum,
    if(relative_idx > 0, NULL, coalesce(stock_cover_7d, 0)) AS stock_cover_7d
FROM placed
WHERE relative_idx >= -13
QUALIFY count(*) OVER (PARTITION BY sku_id, warehouse) = 21
