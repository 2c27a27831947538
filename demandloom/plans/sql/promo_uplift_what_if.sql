SELECT
    demand_date,
    sku_id,
    warehouse,
    demand_units,
    if(promotion = 1, NULL, uplift) AS applied_uplift,
    coalesce(round_even(demand_units * applied_uplift, 0)::BIGINT, demand_units) AS what_if_demand
FROM $planned_days
