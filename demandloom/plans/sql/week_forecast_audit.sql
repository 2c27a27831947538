WITH expected AS (SELECT * FROM $panel_days QUALIFY demand_date > max(demand_date) OVER () - 7)
SELECT
    sku_id,
    warehouse,
    count(promotion) AS expected_days,
    count(promotion) FILTER (multi_pred IS NOT NULL) AS matched_days,
    count(*) - expected_days AS extra_days,
    count(multi_pred) FILTER (expected.demand_units <> offered.demand_units) AS differing_actuals,
    matched_days = expected_days AND extra_days = 0 AND differing_actuals = 0 AS is_aligned
FROM expected
FULL JOIN (SELECT DISTINCT * FROM week_forecasts) AS offered USING (demand_date, sku_id, warehouse)
GROUP BY sku_id, warehouse
