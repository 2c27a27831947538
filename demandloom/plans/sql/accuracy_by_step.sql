WITH scored AS (
    SELECT
        unnest(['gbt', 'seasonal']) AS model,
        (demand_date - (SELECT min(demand_date) FROM holdout_forecasts) + 1)::INT AS step,
        unnest(['1-step', 'multi-step']) AS regime,
        actual,
        unnest([gbt_pred, seasonal_pred]) AS forecast
    FROM $archived_forecasts
)
SELECT * FROM $grouped_accuracy
