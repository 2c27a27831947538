-- The panel with each series day once.
SELECT DISTINCT * FROM inventory_days
