-- The archived days of the validation week and the test week that can be blended.
SELECT * REPLACE (coalesce(seasonal_pred, 0) AS seasonal_pred), age < 7 AS is_test
FROM $archived_forecasts
WHERE age < 14 AND actual IS NOT NULL AND gbt_pred IS NOT NULL
