WITH days AS (SELECT *, strftime(demand_date, '%Y-%m') AS year_month FROM $panel_days),
grid AS (SELECT * FROM (SELECT DISTINCT sku_id FROM days), (SELECT DISTINCT year_month FROM days))
SELECT sku_id, year_month, coalesce(sum(demand_units), 0)::BIGINT AS total_demand
FROM grid
LEFT JOIN days USING (sku_id, year_month)
GROUP BY sku_id, year_month
