-- The saved model's forecasts for the relation `features` of the including statement.
WITH RECURSIVE inputs AS MATERIALIZED $feature_values,
walk AS (
    SELECT demand_date, sku_id, warehouse, node_key FROM features, tree_nodes WHERE node_depth = 0
    UNION ALL
    SELECT
        demand_date,
        sku_id,
        warehouse,
        if(
            coalesce(
                list_contains(left_values, text_value), number_value <= threshold, null_goes_left
            ),
            left_key,
            right_key
        )
    FROM walk
    JOIN tree_nodes USING (node_key)
    JOIN inputs USING (demand_date, sku_id, warehouse, feature)
)
SELECT demand_date, sku_id, warehouse, greatest(sum(leaf_value), 0) AS predicted
FROM walk
JOIN tree_nodes USING (node_key)
GROUP BY ALL
