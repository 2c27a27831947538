-- The report that counts for each reported series day.
SELECT
    demand_date, sku_id, warehouse, report_id, reported_at,
    demand_units, inventory_level, stockout_units, promotion
FROM stock_reports
WHERE sku_id IS NOT NULL AND demand_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sku_id, warehouse, demand_date ORDER BY reported_at DESC, report_id DESC
) = 1
