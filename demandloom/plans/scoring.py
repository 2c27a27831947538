"""Jobs that score data with a saved tree model. `model_dir` defaults to `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from demandloom.columns import SERIES_KEY
from demandloom.functions.dates import days_before
from demandloom.models import scoring
from demandloom.models.saved_model import SavedModel
from demandloom.operators.accuracy import error_distribution, build_series_report
from demandloom.operators.explorer import filter_series, get_filter_options
from demandloom.operators.features import (
    build_features,
    get_feature_days,
    build_holdout_features,
    get_latest_feature_date,
    filter_with_warm_up,
)
from demandloom.operators.joins import semi_join_keys
from demandloom.operators.series import deduplicate_series_days, get_latest_date
from demandloom.operators.splits import HOLDOUT
from demandloom.scratch import checkpoint_to_shared_storage
from demandloom.sources.outputs import resolve_output_folder
from demandloom.sources.tables import read_panel, read_table


def load_model_and_holdout(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[SavedModel, DataFrame]:
    model = SavedModel.load(spark, model_dir or data_dir)
    required_columns = ["category", *model.features.names]
    return model, build_holdout_features(read_panel(spark, data_dir), required_columns)


def score_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Generate one-day-ahead forecasts for every series day in the holdout."""
    scored = scoring.score_days(*load_model_and_holdout(spark, data_dir, model_dir))
    return resolve_output_folder(spark, "score_saved_model", out_dir).write(
        "scored_holdout", scored
    )


def forecast_series_view(
    spark: SparkSession,
    data_dir: str,
    sku_id: str | None = None,
    warehouse: str | None = None,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return one series' holdout forecasts, errors, promotions and seven-step-ahead forecasts.

    Every row repeats the series' headline metrics. The product and warehouse default to the first
    that have forecasts. The filter options and an error histogram are written as reports.
    """
    model = SavedModel.load(spark, model_dir or data_dir)
    panel = read_panel(spark, data_dir)
    latest_date = get_latest_feature_date(panel)
    recent_panel = filter_with_warm_up(panel, days_before(latest_date, HOLDOUT.oldest))
    available_keys = checkpoint_to_shared_storage(
        get_feature_days(recent_panel)
        .filter(HOLDOUT.of(latest_date))
        .select(SERIES_KEY)
        .distinct()
    )
    selected_keys = filter_series(available_keys, sku_id, warehouse)

    holdout = build_features(semi_join_keys(recent_panel, selected_keys)).filter(
        HOLDOUT.of(latest_date)
    )
    scored = checkpoint_to_shared_storage(
        scoring.score_days(model, holdout, "product_name", "promotion")
    )
    resolve_output_folder(spark, "forecast_series_view", out_dir).report(
        choices=get_filter_options(available_keys),
        error_histogram=error_distribution(scored, "predicted"),
    )
    week_forecasts = semi_join_keys(
        read_table(spark, data_dir, "week_forecasts"), selected_keys
    )
    return build_series_report(
        scored, deduplicate_series_days(week_forecasts, "multi_pred")
    )


def boosting_curve(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute holdout error by number of trees and flag the early stopping point."""
    curve = scoring.error_by_tree_count(
        *load_model_and_holdout(spark, data_dir, model_dir)
    )
    return scoring.mark_early_stop(curve)


def recursive_week_forecast(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Forecast the last week recursively so the one-step model is comparable to seven-step models."""
    panel = read_panel(spark, data_dir)
    model = SavedModel.load(spark, model_dir or data_dir)
    return scoring.forecast_last_week_recursively(model, panel, get_latest_date(panel))


def split_count_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the model's top 20 features by split count."""
    model_dir = model_dir or data_dir
    return scoring.split_counts(
        read_table(spark, model_dir, "tree_nodes"),
        read_table(spark, model_dir, "model_features"),
    )
