WITH series AS (
    SELECT sku_id, warehouse, min(demand_date) AS own_first, max(demand_date) AS own_last
    FROM inventory_days
    GROUP BY ALL
),
calendar AS (
    SELECT
        min(demand_date) AS first_date,
        unnest(generate_series(min(demand_date), max(demand_date), INTERVAL 1 DAY))::DATE
            AS calendar_date
    FROM inventory_days
),
grid AS (SELECT *, calendar_date AS demand_date FROM series, calendar)
SELECT
    demand_date,
    sku_id,
    warehouse,
    (demand_date - first_date)::INT AS time_idx,
    CASE
        WHEN p.promotion IS NOT NULL THEN 'recorded'
        WHEN demand_date BETWEEN own_first AND own_last THEN 'gap'
        ELSE 'outside'
    END AS day_kind,
    if(day_kind = 'recorded', p.demand_units, 0) AS demand_units,
    coalesce(p.stockout_units, 0) AS stockout_units,
    coalesce(p.promotion, 0) AS promotion
FROM grid
LEFT JOIN $panel_days AS p USING (demand_date, sku_id, warehouse)
