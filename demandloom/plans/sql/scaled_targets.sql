WITH aged AS (SELECT *, max(demand_date) OVER () - demand_date AS age FROM $panel_days)
SELECT
    demand_date,
    sku_id,
    warehouse,
    demand_units,
    avg(demand_units) FILTER (age >= 7) OVER series AS center,
    stddev_samp(demand_units) FILTER (age >= 7) OVER series AS spread,
    (demand_units - center) / nullif(spread, 0) AS scaled,
    if(scaled > 100, scaled, ln(1 + exp(scaled))) AS softplus
FROM aged
WHERE age <= 180
WINDOW series AS (PARTITION BY sku_id, warehouse)
