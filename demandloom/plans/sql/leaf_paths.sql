-- Each split above each leaf, the side on which the leaf lies, and that side's share of the cover.
WITH RECURSIVE edges AS (
    SELECT
        child.node_key AS child_key,
        parent.node_key,
        parent.feature,
        child.node_key = parent.left_key AS lies_left,
        child.cover / parent.cover AS share
    FROM tree_nodes AS parent
    JOIN tree_nodes AS child
        ON child.tree_no = parent.tree_no AND child.node_key IN (parent.left_key, parent.right_key)
    WHERE NOT parent.is_leaf
),
ancestry AS (
    SELECT node_key AS leaf_key, node_key AS child_key FROM tree_nodes WHERE is_leaf
    UNION ALL
    SELECT leaf_key, node_key FROM ancestry JOIN edges USING (child_key)
)
SELECT leaf_key, node_key, feature, lies_left, share FROM ancestry JOIN edges USING (child_key)
