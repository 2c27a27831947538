"""Precompute the tables for a five-page dashboard so that pages need no computation at read time."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandloom.columns import DATE, SERIES_KEY, SERIES_DAY_KEY
from demandloom.functions import metrics
from demandloom.models import scoring
from demandloom.models.saved_model import SavedModel
from demandloom.operators import accuracy, explorer, overview
from demandloom.operators.blending import (
    SCORECARD,
    WITHOUT_SEASONAL,
    Ensemble,
    with_blends,
)
from demandloom.operators.features import (
    build_features,
    filter_features_to_window,
    get_latest_feature_date,
    build_recent_features,
)
from demandloom.operators.series import deduplicate_series_days, get_latest_date
from demandloom.operators.splits import HOLDOUT
from demandloom.plans.blending import fresh_ensemble
from demandloom.plans.features import store_features
from demandloom.scratch import checkpoint_to_shared_storage
from demandloom.session import scale_shuffle_partitions
from demandloom.sources.outputs import OutputFolder, resolve_output_folder
from demandloom.sources.tables import read_panel, read_table


def build_overview_page(
    daily_demand: DataFrame, monthly_totals: DataFrame
) -> dict[str, DataFrame]:
    """Build category tables from daily category demand and product tables from monthly totals."""
    category_demand = daily_demand.withColumnRenamed("total_demand", "demand_units")
    return {
        "overview/daily_category_demand": daily_demand,
        "overview/category_shares": overview.category_shares(category_demand),
        "overview/product_months": overview.pivot_demand_by_month(monthly_totals),
        "overview/product_ranking": overview.rank_products(monthly_totals),
    }


def build_explorer_page(
    features: DataFrame, monthly_totals: DataFrame
) -> dict[str, DataFrame]:
    """Build each series' full history and its KPIs over the default date range."""
    filtered_features = explorer.filter_date_range(features)
    return {
        "explorer/choices": explorer.get_filter_options(monthly_totals),
        "explorer/history": explorer.select_daily_metrics(features),
        "explorer/promotion_bands": explorer.promotion_bands(features),
        "explorer/series_figures": explorer.series_figures(filtered_features),
        "explorer/demand_histograms": explorer.compute_demand_distribution(
            filtered_features
        ),
    }


def build_performance_page(
    scored: DataFrame, ensemble: Ensemble
) -> dict[str, DataFrame]:
    """Build test-week metrics for four models and per-series holdout metrics for the tree model.

    The cells of the MAPE matrix are ordered by the sorted names in `warehouses`.
    """
    series_metrics = checkpoint_to_shared_storage(
        accuracy.series_accuracy(scored, "gbt_pred")
    )
    labeled = scored.dropna(subset="actual")
    names = checkpoint_to_shared_storage(
        labeled.groupBy(*SERIES_KEY, "product_name").agg(F.min(DATE).alias(DATE))
    )
    earliest_name = F.min_by("product_name", F.struct(DATE, "warehouse")).alias(
        "product_name"
    )
    products = names.groupBy("sku_id").agg(earliest_name)
    warehouses = names.select("warehouse")
    return {
        "performance/models": accuracy.overall_accuracy(
            _build_test_week_forecasts(ensemble), list(SCORECARD)
        ),
        "performance/scorecard": ensemble.scorecard(),
        "performance/series": series_metrics,
        "performance/mape_matrix": accuracy.mape_matrix(
            series_metrics, products, warehouses.distinct()
        ),
        "performance/warehouses": warehouses.distinct(),
    }


def _build_test_week_forecasts(ensemble: Ensemble) -> DataFrame:
    return with_blends(ensemble.test, {"gbt_multi": WITHOUT_SEASONAL})


def _score_holdout(
    model: SavedModel, holdout: DataFrame, folder: OutputFolder
) -> DataFrame:
    scored = folder.write(
        "scored_holdout", scoring.score_days(model, holdout, "product_name")
    )
    return scored.withColumnRenamed("predicted", "gbt_pred")


def build_forecast_page(
    scored: DataFrame, week_forecasts: DataFrame
) -> dict[str, DataFrame]:
    valid_forecasts = week_forecasts.dropna(subset="multi_pred")
    overlay = scored.select(*SERIES_DAY_KEY, "actual", "gbt_pred").join(
        valid_forecasts, SERIES_DAY_KEY
    )
    return {
        "forecast/errors": accuracy.compute_forecast_errors(scored, "gbt_pred"),
        "forecast/error_histograms": accuracy.error_distribution(scored, "gbt_pred"),
        "forecast/overlay": overlay,
    }


def build_explainability_page(
    spark: SparkSession, model_dir: str
) -> dict[str, DataFrame]:
    tree_nodes = read_table(spark, model_dir, "tree_nodes")
    model_features = read_table(spark, model_dir, "model_features")
    return {
        "explainability/split_counts": scoring.split_counts(tree_nodes, model_features)
    }


def refresh_dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Overwrite the tables for all five pages and return the headline KPIs."""
    folder = resolve_output_folder(spark, "refresh_dashboard_tables", out_dir)
    model_dir = model_dir or data_dir
    model = SavedModel.load(spark, model_dir)
    week_forecasts = deduplicate_series_days(
        read_table(spark, data_dir, "week_forecasts"), "multi_pred"
    )

    panel = read_panel(spark, data_dir)
    with scale_shuffle_partitions(panel):
        features = store_features(build_features(panel), folder)
        daily_demand = checkpoint_to_shared_storage(
            overview.aggregate_demand_by_day_and_category(features)
        )
        monthly_totals = folder.write(
            "monthly_totals", overview.monthly_totals(features)
        )
        latest_date = get_latest_date(daily_demand)
        scored = _score_holdout(
            model, filter_features_to_window(features, latest_date, HOLDOUT), folder
        )
        week_forecasts = checkpoint_to_shared_storage(week_forecasts)
        page_tables = folder.write_all(
            build_overview_page(daily_demand, monthly_totals)
            | build_explorer_page(features, monthly_totals)
            | build_performance_page(
                scored, fresh_ensemble(panel, scored, latest_date, week_forecasts)
            )
            | build_forecast_page(scored, week_forecasts)
            | build_explainability_page(spark, model_dir)
        )
    forecast_kpis = {
        "model_mape": page_tables["forecast/errors"]
        .agg(metrics.mape("predicted"))
        .scalar(),
        "overlay_rows": page_tables["forecast/overlay"].agg(F.count("*")).scalar(),
    }
    headline_kpis = overview.compute_overview_kpis(
        monthly_totals, F.col("n_days")
    ).withColumns(forecast_kpis)
    return folder.write("overview/headline", headline_kpis)


def refresh_performance_page(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Overwrite only the performance page tables and return per-series and overall metrics.

    The `holdout_` columns evaluate the tree model over 90 days. The other metrics evaluate the four
    models on the days of the last week that all of them forecast, counted in `week_rows`.
    """
    folder = resolve_output_folder(spark, "refresh_performance_page", out_dir)
    model = SavedModel.load(spark, model_dir or data_dir)
    panel = read_panel(spark, data_dir)
    latest_date = get_latest_feature_date(panel)
    holdout = build_recent_features(
        panel, latest_date, HOLDOUT, ["product_name", *model.features.names]
    )
    scored = _score_holdout(model, holdout, folder)
    ensemble = fresh_ensemble(
        panel, scored, latest_date, read_table(spark, data_dir, "week_forecasts")
    )
    folder.write_all(build_performance_page(scored, ensemble))

    holdout_metrics = accuracy.aggregate_by_series_and_overall(
        scored.dropna(subset="actual"),
        F.min_by("product_name", DATE).alias("product_name"),
        F.count("*").alias("holdout_rows"),
        metrics.mape("gbt_pred").alias("holdout_mape"),
    )
    metric_exprs = [
        metrics.accuracy(accuracy.forecast_of(name), f"{name}_") for name in SCORECARD
    ]
    week_metrics = accuracy.aggregate_by_series_and_overall(
        _build_test_week_forecasts(ensemble),
        F.count("*").alias("week_rows"),
        *chain(*metric_exprs),
    )
    return (
        holdout_metrics.join(week_metrics, ["level", *SERIES_KEY], "left")
        .withColumn(
            "product_name",
            F.when(F.col("level") != accuracy.ALL, F.col("product_name")),
        )
        .fillna(0, "week_rows")
    )
