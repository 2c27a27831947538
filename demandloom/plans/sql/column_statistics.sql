-- Statistics of each column in the relation `numbers` of the including statement.
SELECT
    column_name,
    count(value) AS n_values,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min_value,
    quantile_cont(value, 0.25) AS q25,
    quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q75,
    max(value) AS max_value
FROM (SELECT numbers.* FROM range(1) LEFT JOIN numbers ON true)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
