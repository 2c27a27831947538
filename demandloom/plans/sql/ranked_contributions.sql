-- Each holdout row's contributions, ranked by absolute size.
SELECT
    *,
    row_number() OVER (
        PARTITION BY demand_date, sku_id, warehouse ORDER BY abs(contribution) DESC, feature_no
    )::INT AS rank
FROM $forecast_contributions
JOIN model_features USING (feature)
