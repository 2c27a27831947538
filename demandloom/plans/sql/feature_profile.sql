WITH numbers AS (
    SELECT COLUMNS('lag|roll|momentum|stock_cover|stockout_rate|days_to_year_end')::DOUBLE
    FROM $build_feature_table
)
SELECT * FROM $column_statistics
