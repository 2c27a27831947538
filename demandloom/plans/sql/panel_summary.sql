SELECT
    (SELECT count(*) FROM inventory_days) AS n_raw_rows,
    count(*) AS n_rows,
    min(demand_date) AS first_date,
    max(demand_date) AS last_date,
    count(DISTINCT sku_id) AS n_skus,
    count(DISTINCT warehouse) AS n_warehouses,
    count(DISTINCT (sku_id, warehouse)) AS n_series,
    coalesce(sum(demand_units), 0)::BIGINT AS total_demand,
    coalesce(sum(stockout_units), 0)::BIGINT AS total_stockout,
    100 * avg((stockout_units > 0)::INT) AS stockout_day_pct
FROM $panel_days
