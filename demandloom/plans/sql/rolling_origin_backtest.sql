WITH known AS (
    SELECT
        *,
        max(demand_date) OVER () AS latest,
        latest - (7 * ((latest - demand_date) // 7 + 1))::INT AS origin_date,
        isodow(demand_date) AS weekday
    FROM $panel_days
    QUALIFY demand_units IS NOT NULL
),
history AS (
    SELECT
        *,
        row_number() OVER series AS n_known,
        avg(demand_units) OVER (series ROWS 27 PRECEDING) AS mean_28
    FROM known
    WINDOW series AS (PARTITION BY sku_id, warehouse ORDER BY demand_date)
),
forecasts AS (
    SELECT
        k.origin_date,
        (k.sku_id, k.warehouse) AS series,
        k.demand_units AS actual,
        unnest(['naive', 'mean_28']) AS model,
        unnest([coalesce(w.demand_units, 0), h.mean_28]) AS forecast
    FROM known AS k
    ASOF JOIN history AS h
        ON h.sku_id = k.sku_id AND h.warehouse = k.warehouse AND h.demand_date <= k.origin_date
    ASOF LEFT JOIN known AS w
        ON w.sku_id = k.sku_id AND w.warehouse = k.warehouse AND w.weekday = k.weekday
        AND w.demand_date <= k.origin_date
    WHERE h.n_known >= 30
)
SELECT
    origin_date,
    model,
    count(DISTINCT series) AS n_series,
    count(*) AS n_rows,
    100 * avg(abs(actual - forecast) / actual) FILTER (actual > 0) AS mape,
    avg(abs(actual - forecast)) AS mae,
    sqrt(avg(pow(actual - forecast, 2))) AS rmse
FROM forecasts
GROUP BY origin_date, model
