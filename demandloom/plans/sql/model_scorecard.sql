WITH labels (model, model_type, horizon) AS (
    VALUES
        ('gbt', 'ML', '1-step'),
        ('seasonal', 'Statistical', '7-step'),
        ('multi', 'Deep Learning', '7-step'),
        ('gbt_multi', 'Ensemble', '7-step')
),
ranked AS (
    SELECT *, row_number() OVER (ORDER BY mape, list_no)::INT AS mape_rank
    FROM labels
    JOIN $ensemble_comparison USING (model)
)
SELECT
    model,
    unnest(['MAPE', 'MAE', 'RMSE']) AS metric,
    model_type,
    horizon,
    unnest([mape, mae, rmse]) AS metric_value,
    mape_rank
FROM ranked
