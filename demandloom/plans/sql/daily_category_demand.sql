SELECT
    demand_date,
    category,
    coalesce(sum(demand_units), 0)::BIGINT AS total_demand,
    count(*) AS n_series
FROM $panel_days
GROUP BY demand_date, category
