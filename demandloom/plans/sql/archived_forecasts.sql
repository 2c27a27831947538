-- The forecast archive with each series day once, and its age in days.
SELECT *, max(demand_date) OVER () - demand_date AS age
FROM (SELECT DISTINCT * FROM holdout_forecasts)
