WITH scored AS (
    SELECT
        unnest(['lag_7', 'mean_7', 'mean_28']) AS model,
        category,
        demand_units AS actual,
        unnest([demand_lag_7d, demand_roll_mean_7d, demand_roll_mean_28d]) AS forecast
    FROM $holdout_features
)
SELECT * FROM $grouped_accuracy
