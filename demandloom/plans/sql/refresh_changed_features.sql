WITH days AS (SELECT * EXCLUDE (report_id, outcome) FROM $upsert_stock_reports)
SELECT * FROM $history_features
