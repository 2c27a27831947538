"""Profiling and data quality jobs for the raw panel."""

from pyspark.sql import DataFrame, SparkSession

from demandloom.columns import MEASURE_COLUMNS, SERIES_DAY_KEY
from demandloom.operators import audits
from demandloom.operators.planning import POLICY_COLUMNS
from demandloom.operators.profiles import compute_summary_stats
from demandloom.operators.series import (
    get_date_range,
    densify,
    deduplicate_series_days,
    get_latest_date,
    find_date_gaps,
)
from demandloom.operators.splits import check_sufficient_history
from demandloom.sources.tables import read_panel, read_table

NUMERIC_COLUMNS = ["unit_cost", "shelf_life_days", *POLICY_COLUMNS, *MEASURE_COLUMNS]


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the panel's size, dates, products, warehouses, demand and stockouts in one row."""
    return audits.summarise_panel(read_panel(spark, data_dir))


def panel_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, dispersion and exact quartiles of each numeric panel column."""
    return compute_summary_stats(
        deduplicate_series_days(read_panel(spark, data_dir), *NUMERIC_COLUMNS),
        NUMERIC_COLUMNS,
    )


def densify_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all series to a shared calendar, filling missing days with zero demand."""
    panel = read_panel(spark, data_dir)
    measure_columns = ["demand_units", "stockout_units", "promotion"]
    dense_panel = densify(
        deduplicate_series_days(panel, *measure_columns),
        *get_date_range(panel),
        measure_columns
    )
    return dense_panel.select(*SERIES_DAY_KEY, "time_idx", "day_kind", *measure_columns)


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps within each series, across which row-based lags differ from calendar lags."""
    return find_date_gaps(read_panel(spark, data_dir))


def series_history_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which series have enough history and holdout days for a per-series model."""
    panel = read_panel(spark, data_dir)
    return check_sufficient_history(
        deduplicate_series_days(panel, "demand_units"), get_latest_date(panel)
    )


def product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's name and category versions. Multiple versions cause join fan-out."""
    return audits.build_product_dimension(read_panel(spark, data_dir))


def week_forecast_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the prediction file against the panel's last week for each series."""
    panel = read_panel(spark, data_dir)
    forecasts = read_table(spark, data_dir, "week_forecasts")
    return audits.audit_week_forecasts(panel, forecasts, get_latest_date(panel))
