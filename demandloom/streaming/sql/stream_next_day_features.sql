WITH reported AS $winning_reports,
days AS (
    SELECT * FROM reported
    UNION ALL BY NAME
    SELECT sku_id, warehouse, max(demand_date) + 1 AS demand_date
    FROM reported
    GROUP BY sku_id, warehouse
)
SELECT
    sku_id,
    warehouse,
    demand_date AS forecast_date,
    demand_lag_1d, demand_lag_7d, demand_lag_14d, demand_lag_28d,
    demand_roll_mean_7d, demand_roll_std_7d, demand_roll_mean_28d, demand_momentum
FROM $history_features
WHERE report_id IS NULL
