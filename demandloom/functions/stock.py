"""Inventory ratios and planning rules for demand and reordering."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandloom.functions.arithmetic import as_indicator, to_hundredths, rounded_ratio
from demandloom.functions.dates import is_weekend

# Planning parameters: trend growth over the full history, yearly seasonality, weekend uplift,
# and each category's peak season as (first month, last month, factor).
TREND_GROWTH = 0.15
YEARLY_AMPLITUDE = 0.25
WEEKEND_FACTOR = 1.15
CATEGORY_PEAKS = {
    "Electronics": (11, 12, 1.4),
    "Health": (1, 1, 1.3),
    "Sports": (6, 8, 1.3),
}

# The standard policy reorders at 1.5 times lead-time demand and orders 30 days of supply.
SAFETY_FACTOR = 1.5
ORDER_DAYS = 30


def stockout_flag() -> Column:
    return as_indicator(F.col("stockout_units") > 0)


def days_of_stock() -> Column:
    """Return closing inventory divided by same-day demand, or null if there is no demand."""
    demand = F.col("demand_units")
    return F.when(demand > 0, rounded_ratio(F.col("inventory_level"), demand, 1))


def days_of_cover(stock: Column, mean_demand: Column) -> Column:
    """Return `stock` divided by mean demand rounded to two decimals, or null if that mean is 0."""
    return rounded_ratio(to_hundredths(stock), to_hundredths(mean_demand), 2)


def trend_factor(day_index: Column, n_days: Column) -> Column:
    return 1 + TREND_GROWTH * day_index / n_days


def seasonality_factor(day: Column, category: Column) -> Column:
    """Return the planned demand multiplier for a date.

    Combines a yearly sinusoid that peaks in June, category peak seasons and weekend uplift.
    """
    month = F.month(day)
    yearly_factor = 1 + YEARLY_AMPLITUDE * F.sin(2 * math.pi * (month - 3) / 12)
    peak_factors = [
        F.when((category == name) & month.between(first_month, last_month), factor)
        for name, (first_month, last_month, factor) in CATEGORY_PEAKS.items()
    ]
    weekend_factor = F.when(is_weekend(day), WEEKEND_FACTOR).otherwise(1.0)
    return yearly_factor * F.coalesce(*peak_factors, F.lit(1.0)) * weekend_factor


def standard_reorder_policy(
    base_units: Column, lead_time_days: Column
) -> dict[str, Column]:
    return {
        "standard_point": F.floor(base_units * lead_time_days * SAFETY_FACTOR),
        "standard_qty": base_units * ORDER_DAYS,
    }
