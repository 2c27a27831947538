"""Per-series views over a date range. Each accepts a single series or all series at once."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandloom.columns import DATE, MEASURE_COLUMNS, SERIES_KEY, SERIES_DAY_KEY
from demandloom.functions.arithmetic import sum_or_zero
from demandloom.functions.dates import DAYS_PER_WEEK, date_literal, day_band_bounds
from demandloom.functions.stock import days_of_stock
from demandloom.operators.series import ordered_series_window, full_series_window

DEFAULT_VIEW_START = date(2024, 1, 1)
DEMAND_BINS = 30
VIEW_COLUMNS = ["product_name", "reorder_point", *MEASURE_COLUMNS]


def filter_date_range(
    df: DataFrame, start: date | str = DEFAULT_VIEW_START, end: date | str | None = None
) -> DataFrame:
    """Filter to dates from `start` to `end` inclusive, with no upper bound if `end` is None."""
    df = df.filter(F.col(DATE) >= date_literal(start))
    return df if end is None else df.filter(F.col(DATE) <= date_literal(end))


def filter_series(
    df: DataFrame, sku_id: str | None = None, warehouse: str | None = None
) -> DataFrame:
    """Filter to one series. An omitted key defaults to its smallest value in the remaining rows."""
    for name, value in zip(SERIES_KEY, (sku_id, warehouse)):
        if value is None:
            value = df.select(name).distinct().agg(F.min(name)).first()[0]
        df = df.filter(F.col(name) == F.lit(value))
    return df


def get_filter_options(df: DataFrame) -> DataFrame:
    """Return the distinct products and warehouses as (`field`, `choice`) rows."""
    return (
        df.select(SERIES_KEY)
        .distinct()
        .unpivot([], SERIES_KEY, "field", "choice")
        .distinct()
    )


def trailing_mean() -> Column:
    """Return the 7-row rolling mean of demand. Rows before the start of the view are excluded."""
    return (
        F.avg("demand_units")
        .over(ordered_series_window().rowsBetween(1 - DAYS_PER_WEEK, 0))
        .alias("rolling_7d")
    )


def select_daily_metrics(daily_df: DataFrame) -> DataFrame:
    """Select each day's product name, measures, stock cover, rolling demand and reorder point."""
    stock_cover = days_of_stock().alias("days_of_stock")
    columns = [
        "product_name",
        *MEASURE_COLUMNS,
        stock_cover,
        trailing_mean(),
        "reorder_point",
    ]
    return daily_df.select(*SERIES_DAY_KEY, *columns)


def build_series_chart_data(daily_df: DataFrame) -> DataFrame:
    """Return daily metrics with the product name and reorder point of each series' first day."""
    header_columns = ["product_name", "reorder_point"]
    first_values = {
        name: F.first(name).over(ordered_series_window()) for name in header_columns
    }
    return select_daily_metrics(daily_df).withColumns(first_values)


def demand_for_promotion_flag(promotion_flag: int) -> Column:
    return F.when(F.col("promotion") == promotion_flag, F.col("demand_units"))


def series_figures(daily_df: DataFrame) -> DataFrame:
    """Compute demand, promotion and stockout metrics per series."""
    demand_columns = {
        "demand": F.col("demand_units"),
        "promo_demand": demand_for_promotion_flag(1),
        "normal_demand": demand_for_promotion_flag(0),
    }
    # Aggregating a string forces a sort, so group by product name first to reduce the rows to sort.
    preaggregated_df = daily_df.groupBy(
        *SERIES_KEY, "product_name", "reorder_point"
    ).agg(
        F.min(DATE).alias(DATE),
        F.count("*").alias("n_days"),
        F.count_if(F.col("promotion") == 1).alias("promo_days"),
        F.count_if(F.col("stockout_units") > 0).alias("stockout_days"),
        *[F.sum(demand).alias(name) for name, demand in demand_columns.items()],
        *[
            F.count(demand).alias(f"n_{name}")
            for name, demand in demand_columns.items()
        ],
    )

    def mean(name: str) -> Column:
        return F.try_divide(F.sum(name), F.sum(f"n_{name}"))

    n_days, promo_days, stockout_days = map(
        F.sum, ["n_days", "promo_days", "stockout_days"]
    )
    return preaggregated_df.groupBy(SERIES_KEY).agg(
        F.min_by("product_name", DATE).alias("product_name"),
        F.min_by("reorder_point", DATE).alias("reorder_point"),
        n_days.alias("n_days"),
        sum_or_zero("demand").alias("total_demand"),
        mean("demand").alias("avg_demand"),
        promo_days.alias("promo_days"),
        (100.0 * promo_days / n_days).alias("promo_pct"),
        stockout_days.alias("stockout_days"),
        (100.0 * stockout_days / n_days).alias("stockout_pct"),
        mean("promo_demand").alias("promo_mean"),
        mean("normal_demand").alias("normal_mean"),
    )


def compute_series_histograms(
    daily_df: DataFrame, value: Column, n_bins: int, count_column: str
) -> DataFrame:
    """Compute an equal-width histogram over each series' value range, omitting empty bins."""
    low = F.col("low")
    value_range = F.col("high") - F.col("low")
    raw_bin_index = F.floor(F.try_divide(n_bins * (F.col("value") - low), value_range))
    bin_index = F.least(F.coalesce(raw_bin_index, F.lit(0)), F.lit(n_bins - 1)).cast(
        "int"
    )
    bounds = {
        "low": F.min("value").over(full_series_window()),
        "high": F.max("value").over(full_series_window()),
    }
    return (
        daily_df.select(*SERIES_KEY, value.cast("double").alias("value"))
        .filter(F.isnotnull("value"))
        .withColumns(bounds)
        .groupBy(*SERIES_KEY, *bounds, bin_index.alias("bin_no"))
        .agg(F.count("*").alias(count_column))
        .select(
            *SERIES_KEY,
            "bin_no",
            (low + F.col("bin_no") * value_range / n_bins).alias("bin_start"),
            (low + (F.col("bin_no") + 1) * value_range / n_bins).alias("bin_end"),
            count_column,
        )
    )


def compute_demand_distribution(daily_df: DataFrame) -> DataFrame:
    return compute_series_histograms(
        daily_df, F.col("demand_units"), DEMAND_BINS, "n_days"
    )


def promotion_bands(panel_df: DataFrame) -> DataFrame:
    """Return each promotion day with the start and end of its shaded chart band."""
    promoted_df = panel_df.filter(F.col("promotion") == 1).select(
        *SERIES_DAY_KEY, "demand_units"
    )
    return promoted_df.distinct().withColumns(day_band_bounds(F.col(DATE)))
