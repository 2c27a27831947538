"""Jobs that produce naive baseline forecasts for benchmarking the trained models."""

from pyspark.sql import DataFrame, SparkSession

from demandloom.operators import baselines
from demandloom.operators.features import build_holdout_features
from demandloom.operators.series import get_latest_date, build_series_histories
from demandloom.sources.tables import read_panel


def baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate seasonal-naive and moving-average forecasts for each series' 90-day holdout."""
    panel = read_panel(spark, data_dir)
    return baselines.forecast_holdout(
        build_series_histories(panel, "demand_units"), get_latest_date(panel)
    )


def lag_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-step lag and rolling-mean forecasts from the raw panel and evaluate them by category."""
    holdout = build_holdout_features(read_panel(spark, data_dir), needed=["category"])
    return baselines.one_step_accuracy(holdout)


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one-week baseline forecasts from every weekly origin in the history."""
    panel = read_panel(spark, data_dir)
    return baselines.backtest_weekly_forecasts(panel, get_latest_date(panel))
