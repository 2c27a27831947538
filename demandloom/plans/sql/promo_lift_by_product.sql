WITH plans AS (
    SELECT sku_id, avg(uplift) AS planned_lift
    FROM (SELECT DISTINCT * FROM promo_periods)
    GROUP BY sku_id
)
SELECT
    sku_id,
    count(demand_units) FILTER (promotion = 1) AS promo_days,
    count(demand_units) FILTER (promotion = 0) AS normal_days,
    avg(demand_units) FILTER (promotion = 1) AS promo_mean,
    avg(demand_units) FILTER (promotion = 0) AS normal_mean,
    promo_mean / nullif(normal_mean, 0) AS measured_lift,
    planned_lift
FROM $panel_days
LEFT JOIN plans USING (sku_id)
GROUP BY sku_id, planned_lift
