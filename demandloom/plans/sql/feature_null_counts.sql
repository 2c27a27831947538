SELECT column_name, count(*) FILTER (is_null) AS n_nulls, count(*) AS n_rows
FROM (SELECT COLUMNS(*) IS NULL FROM $build_feature_table)
    UNPIVOT (is_null FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
HAVING n_nulls > 0
