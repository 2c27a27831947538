-- Every CSV line with its typed fields, and whether it is skipped, accepted or rejected.
WITH split AS (
    SELECT
        *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){14}') AS is_sound,
        [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS f
    FROM panel_lines
),
typed AS (
    SELECT
        *,
        try_cast(f[1] AS DATE) AS demand_date,
        f[2] AS sku_id,
        f[3] AS product_name,
        f[4] AS category,
        f[5] AS warehouse,
        try_cast(f[6] AS DOUBLE) AS unit_cost,
        try_cast(f[7] AS INT) AS shelf_life_days,
        try_cast(f[8] AS INT) AS lead_time_days,
        try_cast(f[9] AS INT) AS reorder_point,
        try_cast(f[10] AS INT) AS reorder_qty,
        try_cast(f[11] AS BIGINT) AS demand_units,
        try_cast(f[12] AS BIGINT) AS inventory_level,
        try_cast(f[13] AS BIGINT) AS stockout_units,
        try_cast(f[14] AS INT) AS promotion
    FROM split
)
SELECT
    * EXCLUDE (is_sound, f),
    CASE
        WHEN coalesce(line_text, '') = ''
            OR split_part(line_text, ',', 1) IN ('demand_date', '"demand_date"')
            THEN 'skipped'
        WHEN is_sound
            AND regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(demand_date) >= 1
            AND sku_id || product_name || category || warehouse IS NOT NULL
            AND (f[6] IS NULL OR regexp_full_match(f[6], '[0-9]+(\.[0-9]+)?'))
            AND (f[6] IS NULL OR isfinite(unit_cost))
            AND list_bool_and([regexp_full_match(field, '[0-9]+(\.0)?') FOR field IN f[7:14]])
            AND (f[7] IS NULL) = (shelf_life_days IS NULL)
            AND (f[11] IS NULL) = (demand_units IS NULL)
            AND (f[12] IS NULL) = (inventory_level IS NULL)
            AND list_count([lead_time_days, reorder_point, reorder_qty, stockout_units]) = 4
            AND promotion IN (0, 1)
            THEN 'accepted'
        ELSE 'rejected'
    END AS status
FROM typed
