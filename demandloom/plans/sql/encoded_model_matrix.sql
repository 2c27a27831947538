WITH sided AS MATERIALIZED (
    SELECT *, if(demand_date > max(demand_date) OVER () - 90, 'test', 'train') AS split_name
    FROM $build_feature_table
),
cells AS MATERIALIZED (
    WITH features AS (SELECT * FROM sided)
    SELECT * FROM $feature_values
),
codes AS (
    SELECT
        feature,
        text_value,
        row_number() OVER (PARTITION BY feature ORDER BY text_value) - 1 AS code
    FROM cells
    JOIN sided USING (demand_date, sku_id, warehouse)
    WHERE is_categorical AND split_name = 'train'
    GROUP BY feature, text_value
)
SELECT
    demand_date,
    sku_id,
    warehouse,
    split_name,
    demand_units AS label,
    list(if(is_categorical, coalesce(code, -1), number_value) ORDER BY feature_no) AS inputs
FROM cells
JOIN sided USING (demand_date, sku_id, warehouse)
LEFT JOIN codes USING (feature, text_value)
GROUP BY demand_date, sku_id, warehouse, split_name, demand_units
