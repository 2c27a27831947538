WITH ranged AS (
    SELECT *, min(error) OVER series AS low, max(error) OVER series AS high
    FROM $forecast_error_rows
    WHERE error IS NOT NULL
    WINDOW series AS (PARTITION BY sku_id, warehouse)
),
binned AS (
    SELECT
        *,
        if(high = low, 0, least(floor((25 * (error - low)) / (high - low)), 24))::INT AS bin_no
    FROM ranged
)
SELECT
    sku_id,
    warehouse,
    bin_no,
    low + bin_no * (high - low) / 25 AS bin_start,
    low + (bin_no + 1) * (high - low) / 25 AS bin_end,
    count(*) AS n_rows
FROM binned
GROUP BY ALL
