"""Jobs that evaluate the accuracy of archived forecasts."""

from pyspark.sql import DataFrame, SparkSession

from demandloom.columns import SERIES_DAY_KEY
from demandloom.operators import accuracy
from demandloom.operators.series import (
    get_date_range,
    deduplicate_series_days,
    get_latest_date,
)
from demandloom.operators.splits import TEST_WEEK
from demandloom.sources.tables import read_table

# Maps each archived model to its forecast horizon type.
ARCHIVED_MODELS = {"gbt": "1-step", "seasonal": "multi-step"}


def _read_archived_forecasts(
    spark: SparkSession, data_dir: str, *models: str
) -> DataFrame:
    holdout = read_table(spark, data_dir, "holdout_forecasts")
    return deduplicate_series_days(
        holdout, "actual", *map(accuracy.forecast_of, models)
    )


def accuracy_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's MAPE, MAE and RMSE overall and by category, product, warehouse and series."""
    forecasts = _read_archived_forecasts(spark, data_dir, *ARCHIVED_MODELS)
    products = read_table(spark, data_dir, "products")
    return accuracy.accuracy_at_all_levels(forecasts, products, list(ARCHIVED_MODELS))


def head_to_head_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the GBT and seasonal models overall and by product, category and warehouse."""
    forecasts = _read_archived_forecasts(spark, data_dir, *ARCHIVED_MODELS)
    products = read_table(spark, data_dir, "products")
    return accuracy.compare_models(forecasts, products, "gbt", "seasonal")


def accuracy_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error by forecast step over the holdout period."""
    holdout_start, _ = get_date_range(read_table(spark, data_dir, "holdout_forecasts"))
    forecasts = _read_archived_forecasts(spark, data_dir, *ARCHIVED_MODELS)
    return accuracy.accuracy_over_horizon(forecasts, holdout_start, ARCHIVED_MODELS)


def series_forecast_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the GBT model's accuracy and bias for each series."""
    return accuracy.series_accuracy(
        _read_archived_forecasts(spark, data_dir, "gbt"), "gbt_pred"
    )


def series_mape_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the GBT model's MAPE by product and warehouse to show which series are hard to forecast."""
    return accuracy.mape_matrix(
        series_forecast_kpis(spark, data_dir),
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "warehouses"),
    )


def forecast_error_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed and percentage error of each GBT forecast."""
    return accuracy.compute_forecast_errors(
        _read_archived_forecasts(spark, data_dir, "gbt"), "gbt_pred"
    )


def error_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 25-bin histogram of the GBT model's signed errors for each series."""
    return accuracy.error_distribution(
        _read_archived_forecasts(spark, data_dir, "gbt"), "gbt_pred"
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail percentage errors, which a mean such as MAPE hides."""
    forecasts = _read_archived_forecasts(spark, data_dir, *ARCHIVED_MODELS)
    return accuracy.error_quantiles(forecasts, list(ARCHIVED_MODELS))


def last_week_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual demand with the GBT and multi-horizon forecasts for the dates in `week_forecasts`."""
    week_forecasts = deduplicate_series_days(
        read_table(spark, data_dir, "week_forecasts"), "multi_pred"
    )
    return accuracy.build_overlay_traces(
        _read_archived_forecasts(spark, data_dir, "gbt"), week_forecasts
    )


def same_week_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the seven-step model with the one-step GBT model over the last seven days."""
    holdout = read_table(spark, data_dir, "holdout_forecasts")
    week_forecasts = read_table(spark, data_dir, "week_forecasts")
    in_last_week = TEST_WEEK.of(get_latest_date(holdout))
    gbt_preds = (
        holdout.filter(in_last_week)
        .select(*SERIES_DAY_KEY, "actual", "gbt_pred")
        .distinct()
    )
    multi_preds = (
        week_forecasts.filter(in_last_week)
        .select(*SERIES_DAY_KEY, "multi_pred")
        .distinct()
    )
    return accuracy.compare_week_and_day_ahead(
        gbt_preds.join(multi_preds, SERIES_DAY_KEY)
    )
