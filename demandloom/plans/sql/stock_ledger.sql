-- Each workable policy, day by day, over the relation `demand_days` of the including statement.
WITH RECURSIVE calendar AS (
    SELECT
        sku_id,
        warehouse,
        unnest(generate_series(min(d.demand_date), max(d.demand_date), INTERVAL 1 DAY))::DATE
            AS demand_date
    FROM demand_days AS d
    GROUP BY sku_id, warehouse
),
policy_days AS MATERIALIZED (
    SELECT reorder_policies.*, demand_date, greatest(demand_units, 0) AS demand
    FROM reorder_policies
    JOIN calendar USING (sku_id, warehouse)
    LEFT JOIN demand_days USING (demand_date, sku_id, warehouse)
    WHERE reorder_qty >= 1 AND lead_time_days >= 1
),
ledger (policy_id, demand_date, received, served, lost, stock, ordered, ordered_on) AS (
    SELECT policy_id, min(demand_date), 0::BIGINT, 0::BIGINT, 0::BIGINT, reorder_qty, 0, NULL::DATE
    FROM policy_days
    GROUP BY policy_id, reorder_qty
    UNION ALL
    SELECT
        today.policy_id,
        today.demand_date,
        if(today.demand_date - ordered_on = lead_time_days, reorder_qty, 0) AS arriving,
        least(stock + arriving, demand) AS leaving,
        demand - leaving,
        stock + arriving - leaving AS closing,
        (closing <= reorder_point AND (ordered_on IS NULL OR arriving > 0))::INT AS orders,
        CASE WHEN orders = 1 THEN today.demand_date WHEN arriving = 0 THEN ordered_on END
    FROM ledger
    JOIN policy_days AS today
        ON today.policy_id = ledger.policy_id AND today.demand_date = ledger.demand_date + 1
)
SELECT policy_id, demand_date, sku_id, warehouse, demand, received, served, lost, stock, ordered
FROM ledger
JOIN policy_days USING (policy_id, demand_date)
