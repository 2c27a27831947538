-- Each series day with the number of planned promotions that cover it and their greatest uplift.
SELECT
    demand_date, d.sku_id, warehouse, demand_units, promotion,
    count(DISTINCT promo_id) AS n_periods,
    max(uplift) AS uplift
FROM $panel_days AS d
LEFT JOIN promo_periods AS p
    ON p.sku_id = d.sku_id AND demand_date >= start_date AND demand_date - start_date < n_days
GROUP BY ALL
