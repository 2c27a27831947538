-- One row per model feature and row in the relation `features` of the including statement.
WITH texts AS (
    SELECT
        {'demand_date': demand_date, 'sku_id': sku_id, 'warehouse': warehouse} AS series_day,
        COLUMNS(*)::VARCHAR
    FROM features
)
SELECT
    series_day.*,
    model_features.*,
    if(is_categorical, NULL, value)::DOUBLE AS number_value,
    if(is_categorical, value, NULL) AS text_value
FROM (FROM texts UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE series_day))))
JOIN model_features USING (feature)
