WITH counted AS (
    SELECT feature, feature_no, count(node_key) FILTER (NOT is_leaf) AS n_splits
    FROM model_features
    LEFT JOIN tree_nodes USING (feature)
    GROUP BY feature, feature_no
)
SELECT
    feature,
    row_number() OVER (ORDER BY n_splits DESC, feature_no)::INT AS rank,
    n_splits,
    n_splits / nullif(max(n_splits) OVER (), 0) AS relative_score
FROM counted
QUALIFY rank <= 20
