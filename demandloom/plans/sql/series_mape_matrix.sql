WITH series AS $series_forecast_kpis,
grid AS (SELECT * FROM (SELECT DISTINCT sku_id FROM series), warehouses)
SELECT sku_id, product_name, list(round(mape, 2) ORDER BY warehouse) AS mapes
FROM grid
LEFT JOIN series USING (sku_id, warehouse)
LEFT JOIN products USING (sku_id)
GROUP BY sku_id, product_name
