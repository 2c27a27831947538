WITH features AS $holdout_features
SELECT
    demand_date, sku_id, warehouse, rank, feature, contribution,
    if(contribution > 0, 'UP', 'DOWN') AS direction,
    number_value,
    text_value
FROM $ranked_contributions
JOIN $feature_values USING (demand_date, sku_id, warehouse, feature)
WHERE rank <= 5
