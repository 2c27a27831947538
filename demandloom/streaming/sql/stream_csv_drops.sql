SELECT * EXCLUDE (line_id), line_id
FROM $ingest_panel_csv
QUALIFY line_id = max(line_id) OVER (PARTITION BY demand_date, sku_id, warehouse)
