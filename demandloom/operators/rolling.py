"""Lag features and rolling statistics over the previous 28 rows of a series.

A history array is already sorted by date, so each row's lookback is a slice of it. Unlike a window
function, this avoids sorting the daily rows and holds only one series in memory at a time.
Statistics for the longer windows are combined from the slice's four weekly summaries.
"""

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandloom.functions.arithmetic import (
    sum_columns,
    as_indicator,
    to_hundredths,
    rounded_ratio,
)
from demandloom.functions.dates import DAYS_PER_WEEK
from demandloom.functions.stock import days_of_cover

LAGS = (1, 7, 14, 28)
ROLLING_WINDOW_SIZES = (7, 14, 28)
WARM_UP_ROWS = 28

LAG_FEATURES = [f"demand_lag_{lag}d" for lag in LAGS]
ROLLING_FEATURES = [
    f"demand_roll_{statistic}_{window_size}d"
    for window_size in ROLLING_WINDOW_SIZES
    for statistic in ("mean", "std", "min", "max")
]
HISTORY_FEATURES = [
    *LAG_FEATURES,
    *ROLLING_FEATURES,
    "stockout_rate_28d",
    "demand_momentum",
    "stock_cover_7d",
    "inventory_lag_1d",
    "stockout_lag_1d",
]

_WEEK_OFFSETS = range(WARM_UP_ROWS // DAYS_PER_WEEK)

# Maps new column names to expressions. A layer can reference columns added by earlier layers.
ColumnLayer = dict[str, Column]


def with_column_layers(df: DataFrame, layers: Iterable[ColumnLayer]) -> DataFrame:
    for layer in layers:
        df = df.withColumns(layer)
    return df


def indices_after_warm_up() -> Column:
    """Return the 0-based history indices whose previous 28 rows all exist and have non-null demand."""
    n_days = F.size("days")
    index_if_null = F.transform(
        "days.demand_units", lambda demand, idx: F.when(demand.isNull(), idx)
    )
    null_indices = F.array_compact(index_if_null)
    range_starts = F.transform(
        F.array_prepend(null_indices, -1), lambda idx: idx + 1 + WARM_UP_ROWS
    )
    index_ranges = F.zip_with(
        range_starts,
        F.array_append(null_indices, n_days - 1),
        lambda start, end: F.when(start <= end, F.sequence(start, end)),
    )
    return F.flatten(F.array_compact(index_ranges))


def build_history_features(
    histories: DataFrame, indices: Column | None = None
) -> DataFrame:
    """Compute history features for each post-warm-up day in the output of `build_series_histories`.

    Pass `indices` to select a subset of `indices_after_warm_up`. Lags and windows are measured in
    rows and exclude the current row.
    """
    row_idx = F.col("_place")
    series_columns = histories.drop("days").columns
    day_columns = histories.schema["days"].dataType.elementType.names
    array_columns = {
        "_demands": F.col("days.demand_units"),
        "_stockouts": F.transform("days.stockout_units", lambda units: units > 0),
        "_places": indices_after_warm_up() if indices is None else indices,
    }

    def lookback_slice(name: str) -> Column:
        return F.slice(name, row_idx - (WARM_UP_ROWS - 1), WARM_UP_ROWS)

    # Explode a precomputed column so that the rows share their history instead of each copying it.
    daily_df = (
        histories.withColumns(array_columns)
        .withColumn("_place", F.explode("_places"))
        .select(
            *series_columns,
            F.get("days", row_idx).alias("_day"),
            F.reverse(lookback_slice("_demands")).alias("_recent"),
            F.size(F.array_remove(lookback_slice("_stockouts"), False)).alias(
                "_stockout_days"
            ),
            F.get("days", row_idx - 1)["inventory_level"].alias("inventory_lag_1d"),
            as_indicator(F.get("_stockouts", row_idx - 1)).alias("stockout_lag_1d"),
        )
        .select("*", "_day.*")
    )
    layers = [
        *build_next_row_layers(F.col("_recent")),
        build_stock_ratio_layer(F.col("_stockout_days")),
    ]
    return with_column_layers(daily_df, layers).select(
        *series_columns, *day_columns, *HISTORY_FEATURES
    )


def build_next_row_layers(recent_demand: Column) -> list[ColumnLayer]:
    """Build the next row's demand features from an array of the last 28 demands, newest first."""
    # The lambda makes Spark compile this wide layer into small methods, which the JVM can optimise.
    columns = {
        "_lags": F.transform(
            F.lit(list(LAGS)), lambda lag: F.get(recent_demand, lag - 1)
        )
    }
    lags = {name: F.get("_lags", idx) for idx, name in enumerate(LAG_FEATURES)}
    for week_offset in _WEEK_OFFSETS:
        summary = _summarize_week(recent_demand, DAYS_PER_WEEK * week_offset)
        columns |= {
            _weekly_stat_name(name, week_offset): value
            for name, value in summary.items()
        }
    return [columns, lags, *_build_rolling_layers()]


def build_stock_ratio_layer(recent_stockout_days: Column) -> ColumnLayer:
    """Build the stockout rate over the previous 28 rows and the days of stock cover."""
    return {
        "stockout_rate_28d": rounded_ratio(
            recent_stockout_days, F.lit(WARM_UP_ROWS), 3
        ),
        "stock_cover_7d": days_of_cover(
            F.col("inventory_level"), F.col("demand_roll_mean_7d")
        ),
    }


def _weekly_stat_name(statistic: str, week_offset: int) -> str:
    return f"_week_{week_offset}_{statistic}"


def _weekly_stat_columns(
    statistic: str, window_size: int = WARM_UP_ROWS
) -> list[Column]:
    return [
        F.col(_weekly_stat_name(statistic, week_offset))
        for week_offset in range(window_size // DAYS_PER_WEEK)
    ]


def _summarize_week(recent_demand: Column, start: int) -> dict[str, Column]:
    week = F.slice(recent_demand, start + 1, DAYS_PER_WEEK)
    first, *rest = (F.get(recent_demand, start + day) for day in range(DAYS_PER_WEEK))
    # Shift by the first value to avoid catastrophic cancellation when subtracting large squares.
    deltas = [(demand - first).cast("double") for demand in rest]
    squares = [F.pow(delta, 2) for delta in deltas]
    return {
        "sum": sum_columns([first, *rest]),
        "variance": sum_columns(squares) / DAYS_PER_WEEK
        - F.pow(sum_columns(deltas) / DAYS_PER_WEEK, 2),
        "min": F.array_min(week),
        "max": F.array_max(week),
    }


def _build_rolling_layers() -> list[ColumnLayer]:
    columns = {}
    for window_size in ROLLING_WINDOW_SIZES:
        sums = _weekly_stat_columns("sum", window_size)
        mins = _weekly_stat_columns("min", window_size)
        maxes = _weekly_stat_columns("max", window_size)
        mean = rounded_ratio(sum_columns(sums), F.lit(window_size), 2)
        columns |= {
            f"demand_roll_mean_{window_size}d": mean,
            f"demand_roll_std_{window_size}d": to_hundredths(
                _rolling_stddev(window_size)
            )
            / 100,
            f"demand_roll_min_{window_size}d": (
                F.least(*mins) if window_size > DAYS_PER_WEEK else mins[0]
            ),
            f"demand_roll_max_{window_size}d": (
                F.greatest(*maxes) if window_size > DAYS_PER_WEEK else maxes[0]
            ),
        }
    momentum = rounded_ratio(
        to_hundredths(F.col("demand_roll_mean_7d")),
        to_hundredths(F.col("demand_roll_mean_28d")),
        3,
    )
    return [columns, {"demand_momentum": momentum}]


def _rolling_stddev(window_size: int) -> Column:
    """Compute the sample standard deviation from within-week and between-week sums of squares."""
    sums = _weekly_stat_columns("sum", window_size)
    ss_within = [
        variance * DAYS_PER_WEEK
        for variance in _weekly_stat_columns("variance", window_size)
    ]
    ss_between = [F.pow(a - b, 2) / window_size for a, b in combinations(sums, 2)]
    return F.sqrt(sum_columns(ss_within + ss_between) / (window_size - 1))
