WITH ranged AS (
    SELECT *, min(demand_units) OVER series AS low, max(demand_units) OVER series AS high
    FROM $viewed_days
    WHERE demand_units IS NOT NULL
    WINDOW series AS (PARTITION BY sku_id, warehouse)
),
binned AS (
    SELECT *, if(high = low, 0, least(30 * (demand_units - low) // (high - low), 29))::INT AS bin_no
    FROM ranged
)
SELECT
    sku_id,
    warehouse,
    bin_no,
    low + bin_no * (high - low) / 30 AS bin_start,
    low + (bin_no + 1) * (high - low) / 30 AS bin_end,
    count(*) AS n_days
FROM binned
GROUP BY ALL
