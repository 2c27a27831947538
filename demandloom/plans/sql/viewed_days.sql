-- The explorer's default date range.
SELECT * FROM $publish_raw_panel WHERE demand_date >= DATE '2024-01-01'
