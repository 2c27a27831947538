-- Accuracy in the relation `scored` of the including statement, grouped by its other columns.
SELECT
    * EXCLUDE (actual, forecast),
    count(*) AS n_rows,
    100 * avg(abs(actual - forecast) / actual) FILTER (actual > 0) AS mape,
    avg(abs(actual - forecast)) AS mae,
    sqrt(avg(pow(actual - forecast, 2))) AS rmse
FROM scored
WHERE actual IS NOT NULL AND forecast IS NOT NULL
GROUP BY ALL
