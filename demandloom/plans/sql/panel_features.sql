-- The feature rows of the relation `panel` of the including statement.
WITH days AS $raw_columns
SELECT
    *,
    day(demand_date)::INT AS day_of_month,
    weekofyear(demand_date)::INT AS week_of_year,
    (day(demand_date) = 1)::INT AS is_month_start,
    (day(demand_date + 1) = 1)::INT AS is_month_end,
    (quarter(demand_date - 1) <> quarter(demand_date))::INT AS is_quarter_start,
    (quarter(demand_date + 1) <> quarter(demand_date))::INT AS is_quarter_end,
    (make_date(year(demand_date), 12, 31) - demand_date)::INT AS days_to_year_end
FROM $history_features
