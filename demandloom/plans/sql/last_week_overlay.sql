SELECT demand_date, sku_id, warehouse, 'multi' AS trace, multi_pred AS units
FROM week_forecasts
UNION
SELECT demand_date, sku_id, warehouse, unnest(['actual', 'gbt']), unnest([actual, gbt_pred])
FROM holdout_forecasts
SEMI JOIN week_forecasts USING (demand_date, sku_id, warehouse)
