WITH recorded AS (
    SELECT
        sku_id,
        warehouse,
        sum(stockout_units)::BIGINT AS recorded_lost_units,
        avg(inventory_level) AS recorded_mean_stock
    FROM $panel_days
    GROUP BY sku_id, warehouse
)
SELECT
    sku_id,
    warehouse,
    count(*) OVER series AS n_candidates,
    policy_id, lost_units, mean_stock, recorded_lost_units, recorded_mean_stock,
    recorded_lost_units - lost_units AS units_saved
FROM $policy_replay_kpis
JOIN recorded USING (sku_id, warehouse)
WINDOW series AS (PARTITION BY sku_id, warehouse)
QUALIFY row_number() OVER (series ORDER BY lost_units, mean_stock, policy_id) = 1
