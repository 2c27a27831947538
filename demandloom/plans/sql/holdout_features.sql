-- The feature rows of the last 90 days.
SELECT * FROM $build_feature_table QUALIFY demand_date > max(demand_date) OVER () - 90
