WITH splits (split_name, youngest, oldest) AS (
    VALUES
        ('global_train', 90, NULL),
        ('global_test', 0, 89),
        ('blend_train', 14, NULL),
        ('blend_validation', 7, 13),
        ('blend_test', 0, 6),
        ('multi_train', 7, 180)
),
aged AS (
    SELECT demand_date, (sku_id, warehouse) AS series, max(demand_date) OVER () - demand_date AS age
    FROM $build_feature_table
)
SELECT
    split_name,
    count(age) AS n_rows,
    count(DISTINCT series) AS n_series,
    min(demand_date) AS first_date,
    max(demand_date) AS last_date
FROM splits
LEFT JOIN aged ON age >= youngest AND (oldest IS NULL OR age <= oldest)
GROUP BY split_name
