-- Which way each split of the saved model sends each holdout row.
WITH features AS $holdout_features
SELECT
    demand_date,
    sku_id,
    warehouse,
    node_key,
    CASE
        WHEN number_value IS NULL AND text_value IS NULL THEN null_goes_left
        WHEN is_categorical THEN list_contains(left_values, text_value)
        ELSE number_value <= threshold
    END AS goes_left
FROM $feature_values
JOIN tree_nodes USING (feature)
WHERE NOT is_leaf
