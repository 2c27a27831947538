WITH panel AS $panel_days
SELECT * FROM $panel_features
