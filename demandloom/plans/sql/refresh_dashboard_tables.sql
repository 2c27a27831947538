WITH recorded AS (
    SELECT
        coalesce(sum(demand_units), 0)::BIGINT AS total_demand,
        100 * avg(stockout_flag) AS stockout_rate_pct,
        count(DISTINCT sku_id) AS active_skus,
        count(DISTINCT warehouse) AS active_warehouses
    FROM $build_feature_table
),
forecast AS (
    SELECT avg(error_pct) FILTER (actual > 0) AS model_mape, count(multi_pred) AS overlay_rows
    FROM $score_saved_model
    LEFT JOIN (SELECT DISTINCT * FROM week_forecasts) USING (demand_date, sku_id, warehouse)
)
SELECT * FROM recorded, forecast
