WITH span AS (
    SELECT min(demand_date) AS first_date, max(demand_date) - first_date + 1 AS n_days
    FROM inventory_days
)
SELECT
    demand_date,
    sku_id,
    warehouse,
    demand_units,
    floor(base_demand * demand_scale)::BIGINT AS base_units,
    1 + 0.15 * (demand_date - first_date) / n_days AS trend,
    (1 + 0.25 * sin(2 * pi() * (month - 3) / 12))
        * CASE
            WHEN products.category = 'Electronics' AND month IN (11, 12) THEN 1.4
            WHEN products.category = 'Health' AND month = 1 THEN 1.3
            WHEN products.category = 'Sports' AND month IN (6, 7, 8) THEN 1.3
            ELSE 1
        END
        * if(is_weekend = 1, 1.15, 1) AS season,
    base_units * trend * season AS projected
FROM (SELECT * FROM $publish_raw_panel, span)
JOIN products USING (sku_id)
JOIN warehouses USING (warehouse)
