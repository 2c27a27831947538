WITH valued AS (
    SELECT demand_date, sku_id, warehouse, category, feature, feature_value
    FROM $holdout_features
        UNPIVOT (feature_value FOR feature IN (promotion, day_of_week, is_weekend))
)
SELECT
    category,
    feature,
    feature_value,
    count(*) AS n_rows,
    avg(contribution) AS mean_contribution,
    avg(abs(contribution)) AS mean_abs_contribution
FROM valued
JOIN $forecast_contributions USING (demand_date, sku_id, warehouse, feature)
GROUP BY category, feature, feature_value
