"""Build the feature table: the panel plus history and calendar features, excluding warm-up rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandloom.columns import ATTRIBUTE_COLUMNS, DATE, MEASURE_COLUMNS, SERIES_KEY
from demandloom.functions.arithmetic import clip_at_zero
from demandloom.functions.dates import (
    basic_calendar_columns,
    date_literal,
    days_before,
    extended_calendar_columns,
)
from demandloom.functions.stock import days_of_stock, stockout_flag
from demandloom.operators.joins import semi_join_keys
from demandloom.operators.rolling import (
    HISTORY_FEATURES,
    LAG_FEATURES,
    ROLLING_FEATURES,
    WARM_UP_ROWS,
    build_history_features,
)
from demandloom.operators.series import (
    get_date_range,
    compute_day_runs,
    get_latest_date,
    build_series_histories,
    full_series_window,
)
from demandloom.operators.splits import HOLDOUT, RelativeDateRange
from demandloom.schemas import PANEL_COLUMNS
from demandloom.scratch import checkpoint_to_shared_storage

BASIC_CALENDAR = ["day_of_week", "month", "quarter", "is_weekend", "year"]
EXTENDED_CALENDAR = [
    "day_of_month",
    "week_of_year",
    "is_month_start",
    "is_month_end",
    "is_quarter_start",
    "is_quarter_end",
    "days_to_year_end",
]
RAW_COLUMNS = [*PANEL_COLUMNS, *BASIC_CALENDAR, "days_of_stock", "stockout_flag"]
FEATURE_COLUMNS = [*RAW_COLUMNS, *HISTORY_FEATURES, *EXTENDED_CALENDAR]
PROFILED_FEATURES = [*HISTORY_FEATURES, "stockout_flag", "days_to_year_end"]

COLUMN_GROUPS = {
    "identity": [DATE, "sku_id", "product_name", "category", "warehouse"],
    "product": ["unit_cost", "shelf_life_days"],
    "policy": ["lead_time_days", "reorder_point", "reorder_qty"],
    "readings": [*MEASURE_COLUMNS, "days_of_stock", "stockout_flag"],
    "lags": [*LAG_FEATURES, "inventory_lag_1d", "stockout_lag_1d"],
    "rolling": ROLLING_FEATURES,
    "ratios": ["stockout_rate_28d", "demand_momentum", "stock_cover_7d"],
    "calendar": [*BASIC_CALENDAR, *EXTENDED_CALENDAR],
}

# Days to search for a series' warm-up rows before falling back to its full history. The bitmask
# uses one bit per day and must fit in a bigint.
LOOKBACK_DAYS = 56


def with_row_level_features(daily_df: DataFrame) -> DataFrame:
    """Add the calendar and stock features that depend only on the current row."""
    stock_columns = {"days_of_stock": days_of_stock(), "stockout_flag": stockout_flag()}
    return daily_df.withColumns(basic_calendar_columns(F.col(DATE)) | stock_columns)


def build_features_from_histories(
    histories_df: DataFrame, positions: Column | None = None
) -> DataFrame:
    """Build all features for each history's days after warm-up, optionally only at `positions`."""
    daily_df = with_row_level_features(build_history_features(histories_df, positions))
    return daily_df.withColumns(extended_calendar_columns(F.col(DATE)))


def build_features(
    panel_df: DataFrame, needed: Sequence[str] = ATTRIBUTE_COLUMNS
) -> DataFrame:
    """Build a panel's feature rows with a single shuffle.

    Attribute columns not listed in `needed` are pruned before the shuffle.
    """
    attributes = [name for name in ATTRIBUTE_COLUMNS if name in needed]
    features_df = build_features_from_histories(
        build_series_histories(panel_df, *attributes, *MEASURE_COLUMNS)
    )
    excluded_columns = set(ATTRIBUTE_COLUMNS) - set(attributes)
    return features_df.select(
        [name for name in FEATURE_COLUMNS if name not in excluded_columns]
    )


def get_feature_days(panel_df: DataFrame, *columns: str) -> DataFrame:
    """Return the series days that have a feature row, computed from runs of consecutive days."""
    preceding_window = (
        full_series_window()
        .orderBy("first_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_demand_value = F.col("is_known")
    rows_before = F.col("rows_before")
    n_days = F.datediff("last_date", "first_date") + 1
    last_null_position = F.max(F.when(~has_demand_value, rows_before + n_days)).over(
        preceding_window
    )
    remaining_warm_up = WARM_UP_ROWS - (
        rows_before - F.coalesce(last_null_position, F.lit(0))
    )
    feature_date_bounds = {
        "first_warm": F.date_add(
            "first_date", clip_at_zero(remaining_warm_up).cast("int")
        ),
        "last_warm": F.when(has_demand_value, F.col("last_date")).otherwise(
            F.col("first_date")
        ),
    }
    return (
        compute_day_runs(
            panel_df.withColumn("is_known", F.isnotnull("demand_units")),
            "is_known",
            *columns
        )
        .withColumn(
            "rows_before", F.coalesce(F.sum(n_days).over(preceding_window), F.lit(0))
        )
        .withColumns(feature_date_bounds)
        .filter(F.col("first_warm") <= F.col("last_warm"))
        .select(
            F.explode(F.sequence("first_warm", "last_warm")).alias(DATE),
            *SERIES_KEY,
            *columns
        )
    )


def get_latest_feature_date(panel_df: DataFrame) -> date | None:
    """Return the latest date with a feature row. Scanning the last few weeks usually suffices."""
    latest_date = get_latest_date(panel_df)
    last_weeks_df = panel_df.filter(RelativeDateRange(0, WARM_UP_ROWS).of(latest_date))
    return get_latest_date(get_feature_days(last_weeks_df)) or get_latest_date(
        get_feature_days(panel_df)
    )


def get_earliest_feature_date(panel_df: DataFrame) -> date | None:
    """Return the earliest date with a feature row. Scanning the first few weeks usually suffices."""
    earliest_date, _ = get_date_range(panel_df)
    first_weeks_df = panel_df.filter(
        F.col(DATE) <= F.date_add(date_literal(earliest_date), LOOKBACK_DAYS)
    )
    return (
        get_date_range(get_feature_days(first_weeks_df))[0]
        or get_date_range(get_feature_days(panel_df))[0]
    )


def build_recent_features(
    panel_df: DataFrame,
    latest_date: date | None,
    date_range: RelativeDateRange,
    needed: Sequence[str] = ATTRIBUTE_COLUMNS,
) -> DataFrame:
    """Build the feature rows for a recent date range without shuffling the full history."""
    recent_df = filter_with_warm_up(
        panel_df, days_before(latest_date, date_range.oldest)
    )
    return build_features(
        recent_df.filter(RelativeDateRange(date_range.youngest).of(latest_date)), needed
    ).filter(date_range.of(latest_date))


def build_holdout_features(
    panel_df: DataFrame, needed: Sequence[str] = ATTRIBUTE_COLUMNS
) -> DataFrame:
    """Build the feature rows for the holdout period (the last 90 days)."""
    return build_recent_features(
        panel_df, get_latest_feature_date(panel_df), HOLDOUT, needed
    )


def filter_features_to_window(
    features_df: DataFrame, latest_date: date | None, date_range: RelativeDateRange
) -> DataFrame:
    """Filter to a recent date range, letting Spark prune earlier quarters and months at the scan."""
    start_date = days_before(latest_date, date_range.oldest)
    quarter_offset = (
        4 * (F.col("year") - F.year(start_date))
        + F.col("quarter")
        - F.quarter(start_date)
    )
    month_offset = (
        12 * (F.col("year") - F.year(start_date)) + F.col("month") - F.month(start_date)
    )
    return features_df.filter(
        (quarter_offset >= 0) & (month_offset >= 0) & date_range.of(latest_date)
    )


def filter_with_warm_up(panel_df: DataFrame, start_date: Column) -> DataFrame:
    """Return rows from `start_date` on, plus at least 28 prior rows per series where available.

    A short lookback covers the warm-up for most series. For the few that are new or have long
    gaps, a scan of only the key columns determines how far back to read.
    """
    lookback_start = F.date_sub(start_date, LOOKBACK_DAYS)
    recent_df = panel_df.filter(F.col(DATE) >= lookback_start)
    older_df = panel_df.filter(F.col(DATE) < lookback_start)
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.datediff(DATE, lookback_start)
    )
    n_lookback_days = F.bit_count(
        F.bit_or(F.when(F.col(DATE) < start_date, day_bit).otherwise(0))
    )
    lacks_warm_up = (F.max(DATE) >= start_date) & (n_lookback_days < WARM_UP_ROWS)
    incomplete_series_df = (
        recent_df.groupBy(SERIES_KEY)
        .agg(lacks_warm_up.alias("is_short"))
        .filter("is_short")
        .select(SERIES_KEY)
    )

    warm_up_dates = F.slice(
        F.sort_array(F.collect_set(DATE), asc=False), 1, WARM_UP_ROWS
    )
    older_by_series = semi_join_keys(
        older_df, checkpoint_to_shared_storage(incomplete_series_df)
    ).groupBy(SERIES_KEY)
    warm_up_starts_df = checkpoint_to_shared_storage(
        older_by_series.agg(F.array_min(warm_up_dates).alias(DATE))
    )
    earliest_date, _ = get_date_range(warm_up_starts_df)
    if earliest_date is None:
        return recent_df
    extended_lookback_df = older_df.filter(F.col(DATE) >= date_literal(earliest_date))
    return recent_df.unionByName(
        semi_join_keys(extended_lookback_df, warm_up_starts_df.select(SERIES_KEY))
    )
