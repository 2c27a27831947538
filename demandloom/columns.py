"""Column names and keys shared by all tables.

A *series* is one product in one warehouse, and a *series day* is a series on one date. The
*panel* holds one row per series day.
"""

DATE = "demand_date"
SERIES_KEY = ["sku_id", "warehouse"]
SERIES_DAY_KEY = [DATE, *SERIES_KEY]

# Slowly changing attributes of a series, as of each date.
ATTRIBUTE_COLUMNS = [
    "product_name",
    "category",
    "unit_cost",
    "shelf_life_days",
    "lead_time_days",
    "reorder_point",
    "reorder_qty",
]

# Daily measures reported by each warehouse.
MEASURE_COLUMNS = ["demand_units", "inventory_level", "stockout_units", "promotion"]
