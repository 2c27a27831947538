WITH sided AS (SELECT *, demand_date > max(demand_date) OVER () - 90 AS is_test FROM $panel_days)
SELECT
    sku_id,
    warehouse,
    count(demand_units) FILTER (NOT is_test) AS train_days,
    count(*) FILTER (is_test) AS test_days,
    (max(demand_date) FILTER (is_test) - min(demand_date) FILTER (is_test) + 1)::INT
        AS horizon_days,
    CASE
        WHEN train_days < 30 THEN 'short_history'
        WHEN test_days = 0 THEN 'no_test_days'
        ELSE 'eligible'
    END AS status
FROM sided
GROUP BY sku_id, warehouse
