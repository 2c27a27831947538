WITH stressed AS (
    WITH demand_days AS (
        SELECT * REPLACE (what_if_demand AS demand_units) FROM $promo_uplift_what_if
    )
    SELECT * FROM $stock_ledger
)
SELECT
    policy_id,
    sku_id,
    warehouse,
    sum(stressed.demand - recorded.demand)::BIGINT AS extra_demand,
    sum(recorded.lost)::BIGINT AS lost_units,
    count(*) FILTER (recorded.lost > 0) AS stockout_days,
    sum(stressed.lost)::BIGINT AS stressed_lost_units,
    count(*) FILTER (stressed.lost > 0) AS stressed_stockout_days
FROM $policy_replay AS recorded
JOIN stressed USING (policy_id, demand_date, sku_id, warehouse)
GROUP BY policy_id, sku_id, warehouse
