WITH staged AS (
    SELECT
        row_number() OVER trees::INT AS n_trees,
        actual - sum(leaf_value) OVER trees AS error
    FROM $reached_leaves
    WHERE actual IS NOT NULL
    WINDOW trees AS (PARTITION BY demand_date, sku_id, warehouse ORDER BY tree_no)
),
curve AS MATERIALIZED (
    SELECT n_trees, count(*) AS n_rows, sqrt(avg(error * error)) AS rmse
    FROM staged
    GROUP BY n_trees
),
best_so_far AS (
    SELECT n_trees, arg_min(n_trees, (rmse, n_trees)) OVER (ORDER BY n_trees) AS best
    FROM curve
    QUALIFY n_trees - best >= 50 OR n_trees = max(n_trees) OVER ()
)
SELECT *, n_trees = (SELECT min(best) FROM best_so_far) AS is_best FROM curve
