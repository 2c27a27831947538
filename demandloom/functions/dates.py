"""Calendar features and date predicates, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandloom.columns import DATE
from demandloom.functions.arithmetic import as_indicator

DAYS_PER_WEEK = 7
SATURDAY = 5
SECONDS_PER_DAY = 86_400


def date_literal(day: date | str | None) -> Column:
    """Return a date literal. None (the max date of an empty table) is null and matches no rows."""
    return F.lit(None if day is None else str(day)).cast("date")


def days_before(day: date | None, days: int) -> Column:
    return F.date_sub(date_literal(day), days)


def days_since(day: date | None) -> Column:
    return F.datediff(DATE, date_literal(day))


def is_weekend(day: Column) -> Column:
    return F.weekday(day) >= SATURDAY


def year_month(day: Column | str) -> Column:
    return F.date_format(day, "yyyy-MM")


def basic_calendar_columns(day: Column) -> dict[str, Column]:
    """Return the calendar columns of the raw panel. Monday is day 0."""
    return {
        "day_of_week": F.weekday(day),
        "month": F.month(day),
        "quarter": F.quarter(day),
        "is_weekend": as_indicator(is_weekend(day)),
        "year": F.year(day),
    }


def extended_calendar_columns(day: Column) -> dict[str, Column]:
    """Return features for a date's position in its month, quarter and year, using ISO weeks."""
    is_month_start = F.dayofmonth(day) == 1
    is_month_end = day == F.last_day(day)
    month_in_quarter = F.month(day) % 3
    return {
        "day_of_month": F.dayofmonth(day),
        "week_of_year": F.weekofyear(day),
        "is_month_start": as_indicator(is_month_start),
        "is_month_end": as_indicator(is_month_end),
        "is_quarter_start": as_indicator(is_month_start & (month_in_quarter == 1)),
        "is_quarter_end": as_indicator(is_month_end & (month_in_quarter == 0)),
        "days_to_year_end": F.datediff(
            F.make_date(F.year(day), F.lit(12), F.lit(31)), day
        ),
    }


def calendar_columns(day: Column) -> dict[str, Column]:
    return basic_calendar_columns(day) | extended_calendar_columns(day)


def day_band_bounds(day: Column) -> dict[str, Column]:
    """Return the bounds of a 24-hour band centred on midnight UTC, where charts plot the date."""
    midnight = F.unix_date(day).cast("bigint") * SECONDS_PER_DAY
    return {
        "band_start": F.timestamp_seconds(midnight - SECONDS_PER_DAY // 2),
        "band_end": F.timestamp_seconds(midnight + SECONDS_PER_DAY // 2),
    }
