-- Calendar and stock columns for the relation `panel` of the including statement.
SELECT
    *,
    (isodow(demand_date) - 1)::INT AS day_of_week,
    month(demand_date)::INT AS month,
    quarter(demand_date)::INT AS quarter,
    (isodow(demand_date) >= 6)::INT AS is_weekend,
    year(demand_date)::INT AS year,
    if(demand_units > 0, round_even(10 * inventory_level / demand_units, 0) / 10, NULL)
        AS days_of_stock,
    (stockout_units > 0)::INT AS stockout_flag
FROM panel
