WITH stepped AS (
    SELECT *, (demand_date - max(demand_date) OVER () + 90)::INT AS step FROM $panel_days
),
history AS (
    SELECT *, row_number() OVER (PARTITION BY sku_id, warehouse ORDER BY step DESC) AS recency
    FROM stepped
    WHERE step <= 0 AND demand_units IS NOT NULL
),
means AS (
    SELECT
        sku_id,
        warehouse,
        avg(demand_units) FILTER (recency <= 7) AS mean7_pred,
        avg(demand_units) FILTER (recency <= 28) AS mean28_pred
    FROM history
    GROUP BY sku_id, warehouse
    HAVING count(*) >= 30
),
weekdays AS (
    SELECT sku_id, warehouse, isodow(demand_date) AS weekday, arg_max(demand_units, step) AS latest
    FROM history
    GROUP BY ALL
)
SELECT
    demand_date, sku_id, warehouse, step,
    demand_units AS actual,
    coalesce(latest, 0)::DOUBLE AS naive_pred,
    mean7_pred,
    mean28_pred
FROM (SELECT *, isodow(demand_date) AS weekday FROM stepped WHERE step > 0)
JOIN means USING (sku_id, warehouse)
LEFT JOIN weekdays USING (sku_id, warehouse, weekday)
