WITH demand_days AS (SELECT demand_date, sku_id, warehouse, demand_units FROM $panel_days)
SELECT * FROM $stock_ledger
