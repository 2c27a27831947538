SELECT
    demand_date,
    sku_id,
    warehouse,
    actual,
    sum(leaf_value) AS raw_pred,
    greatest(raw_pred, 0) AS predicted,
    100 * abs(actual - predicted) / nullif(actual, 0) AS error_pct
FROM $reached_leaves
GROUP BY demand_date, sku_id, warehouse, actual
