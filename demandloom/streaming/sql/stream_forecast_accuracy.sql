WITH scored AS (
    SELECT warehouse, reports.demand_units AS actual, multi_pred AS forecast
    FROM $winning_reports AS reports
    JOIN (SELECT DISTINCT * FROM week_forecasts) USING (demand_date, sku_id, warehouse)
)
SELECT * FROM $grouped_accuracy
