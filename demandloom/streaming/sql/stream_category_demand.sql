SELECT
    demand_date,
    coalesce(category, 'unknown') AS category,
    count(*) AS n_series,
    coalesce(sum(demand_units), 0)::BIGINT AS total_demand,
    count(*) FILTER (stockout_units > 0) AS stockout_series
FROM $winning_reports
LEFT JOIN products USING (sku_id)
GROUP BY 1, 2
