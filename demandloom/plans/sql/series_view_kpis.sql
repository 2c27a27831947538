SELECT
    sku_id,
    warehouse,
    arg_min(product_name, demand_date) AS product_name,
    arg_min(reorder_point, demand_date) AS reorder_point,
    count(*) AS n_days,
    coalesce(sum(demand_units), 0)::BIGINT AS total_demand,
    avg(demand_units) AS avg_demand,
    sum(promotion)::BIGINT AS promo_days,
    100 * avg(promotion) AS promo_pct,
    sum(stockout_flag)::BIGINT AS stockout_days,
    100 * avg(stockout_flag) AS stockout_pct,
    avg(demand_units) FILTER (promotion = 1) AS promo_mean,
    avg(demand_units) FILTER (promotion = 0) AS normal_mean
FROM $viewed_days
GROUP BY sku_id, warehouse
