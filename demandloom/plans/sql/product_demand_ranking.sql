SELECT
    sku_id,
    product_name,
    coalesce(sum(demand_units), 0)::BIGINT AS total_demand,
    row_number() OVER (ORDER BY total_demand DESC, sku_id, product_name) AS rank,
    rank <= 10 AS is_top_ten
FROM $panel_days
GROUP BY sku_id, product_name
