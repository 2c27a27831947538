-- The last row of each series.
SELECT *
FROM $panel_days
QUALIFY demand_date = max(demand_date) OVER (PARTITION BY sku_id, warehouse)
