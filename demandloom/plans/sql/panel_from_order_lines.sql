WITH kept AS (
    SELECT
        l_shipdate::DATE AS demand_date,
        p_type || if(p_size <= 25, '-S', '-L') AS sku_id,
        r_name AS warehouse,
        p_type AS category,
        l_partkey,
        l_quantity,
        l_discount
    FROM lineitem
    JOIN part ON p_partkey = l_partkey
    JOIN supplier ON s_suppkey = l_suppkey
    JOIN nation ON n_nationkey = s_nationkey
    JOIN region ON r_regionkey = n_regionkey
    WHERE l_shipdate IS NOT NULL AND p_type IS NOT NULL AND p_size IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(demand_date), max(demand_date), INTERVAL 1 DAY))::DATE
        AS demand_date
    FROM kept
),
grid AS (SELECT * FROM calendar, (SELECT DISTINCT sku_id, warehouse, category FROM kept))
SELECT
    grid.*,
    trunc(coalesce(sum(l_quantity), 0))::BIGINT AS demand_units,
    count(l_partkey) AS n_lines,
    coalesce(bool_or(l_discount >= 0.1), false)::INT AS promotion
FROM grid
LEFT JOIN kept USING (demand_date, sku_id, warehouse, category)
GROUP BY ALL
