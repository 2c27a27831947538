-- Shapley values from their definition, leaf by leaf. Sets of a path's features are bit masks:
-- `followed` those whose splits a row passes, and `known` a coalition.
WITH paths AS MATERIALIZED $leaf_paths,
path_features AS MATERIALIZED (
    SELECT
        leaf_key,
        feature,
        product(share) AS share,
        1 << (row_number() OVER (PARTITION BY leaf_key ORDER BY feature) - 1) AS mask,
        count(*) OVER (PARTITION BY leaf_key)::INT AS n
    FROM paths
    GROUP BY leaf_key, feature
),
worth AS MATERIALIZED (
    SELECT
        leaf_key,
        followed,
        known,
        product(if(known & mask > 0, (followed & mask > 0)::INT, share)) AS weight
    FROM (
        SELECT *, unnest(range(1 << n)) AS known
        FROM (SELECT *, unnest(range(1 << n)) AS followed FROM path_features)
    )
    GROUP BY ALL
),
leaf_shares AS MATERIALIZED (
    SELECT
        leaf_key,
        followed,
        feature,
        sum(
            weight / gamma(n + 1) * if(
                known & mask > 0,
                gamma(bit_count(known)) * gamma(n - bit_count(known) + 1),
                -gamma(bit_count(known) + 1) * gamma(n - bit_count(known))
            )
        ) AS shapley_share
    FROM worth
    JOIN path_features USING (leaf_key)
    GROUP BY ALL
),
met AS (
    SELECT
        demand_date, sku_id, warehouse, leaf_key,
        bit_or(mask) - bit_or(if(goes_left = lies_left, 0, mask)) AS followed
    FROM $split_decisions
    JOIN (SELECT * FROM paths JOIN path_features USING (leaf_key, feature)) USING (node_key)
    GROUP BY demand_date, sku_id, warehouse, leaf_key
),
summed AS (
    SELECT
        demand_date, sku_id, warehouse, s.feature,
        sum(shapley_share * leaf_value) AS contribution
    FROM met
    JOIN leaf_shares AS s USING (leaf_key, followed)
    JOIN tree_nodes ON node_key = leaf_key
    GROUP BY ALL
),
baseline AS (
    SELECT sum(leaf.leaf_value * leaf.cover / root.cover) AS base_value
    FROM tree_nodes AS leaf
    JOIN tree_nodes AS root USING (tree_no)
    WHERE leaf.is_leaf AND root.node_depth = 0
)
SELECT
    demand_date, sku_id, warehouse, feature,
    coalesce(contribution, 0) AS contribution,
    base_value,
    raw_pred
FROM (SELECT * FROM $score_saved_model, model_features, baseline)
LEFT JOIN summed USING (demand_date, sku_id, warehouse, feature)
