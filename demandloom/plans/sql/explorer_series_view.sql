SELECT
    demand_date,
    sku_id,
    warehouse,
    first_value(product_name) OVER series AS product_name,
    demand_units, inventory_level, stockout_units, promotion, days_of_stock,
    avg(demand_units) OVER (series ROWS 6 PRECEDING) AS rolling_7d,
    first_value(reorder_point) OVER series AS reorder_point
FROM $viewed_days
WINDOW series AS (PARTITION BY sku_id, warehouse ORDER BY demand_date)
QUALIFY rank() OVER (ORDER BY sku_id, warehouse) = 1
