SELECT
    demand_date,
    sku_id,
    warehouse,
    n_periods,
    (n_periods > 0)::INT AS planned,
    promotion,
    CASE
        WHEN planned = 1 THEN if(promotion = 1, 'as_planned', 'not_run')
        ELSE if(promotion = 1, 'unplanned', 'none')
    END AS status
FROM $planned_days
