SELECT
    policy_id,
    sku_id,
    warehouse,
    count(*) AS n_days,
    sum(served)::BIGINT AS served_units,
    sum(lost)::BIGINT AS lost_units,
    count(*) FILTER (lost > 0) AS stockout_days,
    100 * stockout_days / n_days AS stockout_day_pct,
    avg(stock) AS mean_stock,
    arg_max(stock, demand_date) AS end_stock,
    sum(ordered)::BIGINT AS orders_placed
FROM $policy_replay
GROUP BY policy_id, sku_id, warehouse
