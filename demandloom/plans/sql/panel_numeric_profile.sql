WITH numbers AS (
    SELECT COLUMNS(* EXCLUDE (demand_date, sku_id, product_name, category, warehouse))::DOUBLE
    FROM $panel_days
)
SELECT * FROM $column_statistics
