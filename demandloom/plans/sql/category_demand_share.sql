SELECT
    category,
    coalesce(sum(demand_units), 0)::BIGINT AS total_demand,
    100 * total_demand / nullif(sum(total_demand) OVER (), 0) AS share_pct
FROM $panel_days
GROUP BY category
