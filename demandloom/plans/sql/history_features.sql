-- Lags, rolling statistics and ratios over the relation `days` of the including statement.
WITH windowed AS (
    SELECT
        *,
        lag(demand_units, 1) OVER series AS demand_lag_1d,
        lag(demand_units, 7) OVER series AS demand_lag_7d,
        lag(demand_units, 14) OVER series AS demand_lag_14d,
        lag(demand_units, 28) OVER series AS demand_lag_28d,
        round_even(100 * sum(demand_units) OVER last_7 / 7, 0) / 100 AS demand_roll_mean_7d,
        round_even(100 * stddev_samp(demand_units) OVER last_7, 0) / 100 AS demand_roll_std_7d,
        min(demand_units) OVER last_7 AS demand_roll_min_7d,
        max(demand_units) OVER last_7 AS demand_roll_max_7d,
        round_even(100 * sum(demand_units) OVER last_14 / 14, 0) / 100 AS demand_roll_mean_14d,
        round_even(100 * stddev_samp(demand_units) OVER last_14, 0) / 100 AS demand_roll_std_14d,
        min(demand_units) OVER last_14 AS demand_roll_min_14d,
        max(demand_units) OVER last_14 AS demand_roll_max_14d,
        round_even(100 * sum(demand_units) OVER last_28 / 28, 0) / 100 AS demand_roll_mean_28d,
        round_even(100 * stddev_samp(demand_units) OVER last_28, 0) / 100 AS demand_roll_std_28d,
        min(demand_units) OVER last_28 AS demand_roll_min_28d,
        max(demand_units) OVER last_28 AS demand_roll_max_28d,
        round_even(1000 * sum((stockout_units > 0)::INT) OVER last_28 / 28, 0) / 1000
            AS stockout_rate_28d,
        lag(inventory_level) OVER series AS inventory_lag_1d,
        lag((stockout_units > 0)::INT) OVER series AS stockout_lag_1d
    FROM days
    WINDOW
        series AS (PARTITION BY sku_id, warehouse ORDER BY demand_date),
        last_7 AS (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
        last_14 AS (series ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
        last_28 AS (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY count(demand_units) OVER last_28 = 28
)
SELECT
    * EXCLUDE (inventory_lag_1d, stockout_lag_1d),
    round_even(
        1000 * round(100 * demand_roll_mean_7d) / nullif(round(100 * demand_roll_mean_28d), 0), 0
    ) / 1000 AS demand_momentum,
    round_even(10000 * inventory_level / nullif(round(100 * demand_roll_mean_7d), 0), 0) / 100
        AS stock_cover_7d,
    inventory_lag_1d,
    stockout_lag_1d
FROM windowed
