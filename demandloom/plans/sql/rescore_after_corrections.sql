WITH recorded AS $panel_days,
sources AS (
    SELECT
        m.*,
        coalesce(earlier.demand_date, first_date) AS source_date
    FROM $upsert_stock_reports AS m
    JOIN (SELECT sku_id, warehouse, min(demand_date) AS first_date FROM recorded GROUP BY ALL)
        USING (sku_id, warehouse)
    ASOF LEFT JOIN recorded AS earlier
        ON m.sku_id = earlier.sku_id
        AND m.warehouse = earlier.warehouse
        AND m.demand_date >= earlier.demand_date
),
panel AS (
    SELECT
        s.* EXCLUDE (report_id, outcome, source_date),
        product_name, category, unit_cost, shelf_life_days,
        lead_time_days, reorder_point, reorder_qty
    FROM sources AS s
    JOIN recorded AS r
        ON r.sku_id = s.sku_id AND r.warehouse = s.warehouse AND r.demand_date = s.source_date
),
previous AS $score_saved_model,
features AS (FROM $panel_features WHERE demand_date > (SELECT max(demand_date) - 90 FROM previous))
SELECT
    demand_date,
    sku_id,
    warehouse,
    demand_units AS actual,
    previous.predicted AS previous_pred,
    merged.predicted,
    CASE
        WHEN previous.predicted IS NULL THEN 'added'
        WHEN merged.predicted IS NULL THEN 'withdrawn'
        WHEN abs(merged.predicted - previous.predicted) > 1e-9 THEN 'revised'
        ELSE 'unchanged'
    END AS outcome
FROM previous
FULL JOIN $panel_forecasts AS merged USING (demand_date, sku_id, warehouse)
JOIN panel USING (demand_date, sku_id, warehouse)
