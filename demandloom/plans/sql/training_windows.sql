WITH kept AS (
    SELECT *, (demand_date - min(demand_date) OVER ())::INT AS time_idx
    FROM $panel_days
    QUALIFY demand_units IS NOT NULL AND max(demand_date) OVER () - demand_date BETWEEN 7 AND 180
)
SELECT
    sku_id,
    warehouse,
    demand_date AS origin_date,
    time_idx,
    category,
    unit_cost,
    lead_time_days,
    list(demand_units) OVER past AS past_demand,
    list(demand_units) OVER future AS future_demand,
    list(promotion) OVER future AS future_promotion
FROM kept
WINDOW
    series AS (PARTITION BY sku_id, warehouse ORDER BY time_idx),
    past AS (series RANGE BETWEEN 13 PRECEDING AND CURRENT ROW),
    future AS (series RANGE BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
QUALIFY len(past_demand) = 14 AND len(future_demand) = 7
