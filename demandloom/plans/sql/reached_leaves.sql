-- The leaf that each holdout row reaches in each tree.
WITH RECURSIVE decisions AS MATERIALIZED $split_decisions,
walk AS (
    SELECT demand_date, sku_id, warehouse, demand_units AS actual, node_key
    FROM $holdout_features, tree_nodes
    WHERE node_depth = 0
    UNION ALL
    SELECT demand_date, sku_id, warehouse, actual, if(goes_left, left_key, right_key)
    FROM walk
    JOIN decisions USING (demand_date, sku_id, warehouse, node_key)
    JOIN tree_nodes USING (node_key)
)
SELECT demand_date, sku_id, warehouse, actual, tree_no, leaf_value
FROM walk
JOIN tree_nodes USING (node_key)
WHERE is_leaf
