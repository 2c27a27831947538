SELECT
    sku_id,
    row_number() OVER (PARTITION BY sku_id ORDER BY min(demand_date), product_name, category)::INT
        AS version_no,
    product_name,
    category,
    min(demand_date) AS first_date,
    max(demand_date) AS last_date,
    count(DISTINCT warehouse) AS n_warehouses,
    count(*) OVER (PARTITION BY sku_id) AS n_versions
FROM inventory_days
GROUP BY sku_id, product_name, category
