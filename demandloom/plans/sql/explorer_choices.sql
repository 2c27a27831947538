SELECT 'sku_id' AS field, sku_id AS choice FROM inventory_days
UNION
SELECT 'warehouse', warehouse FROM inventory_days
