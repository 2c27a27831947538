"""Forecast accuracy metrics by slice.

Every function takes one row per series and date, with an `actual` column. The forecast of a model
`m` is in the column `m_pred`.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandloom.columns import DATE, SERIES_KEY, SERIES_DAY_KEY
from demandloom.functions import metrics
from demandloom.functions.arithmetic import sum_or_zero
from demandloom.functions.dates import days_since
from demandloom.operators.explorer import compute_series_histograms
from demandloom.operators.joins import collect_bounded, append_null_row
from demandloom.operators.profiles import sketch_quantiles
from demandloom.operators.series import ordered_series_window, full_series_window

ALL = "all"
UNKNOWN_CATEGORY = "unknown"
ERROR_BINS = 25
ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
MAX_WAREHOUSES = 100_000

LEVELS = {
    ALL: [],
    "category": ["category"],
    "sku": ["sku_id"],
    "warehouse": ["warehouse"],
    "series": SERIES_KEY,
}
_DIMENSIONS = ["category", *SERIES_KEY]


def forecast_of(model: str) -> str:
    return f"{model}_pred"


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Join `category` from `products`, defaulting to 'unknown' for unmatched products."""
    categories = products.select("sku_id", "category")
    return df.join(categories, "sku_id", "left").fillna(UNKNOWN_CATEGORY, "category")


def with_product_name(df: DataFrame, products: DataFrame) -> DataFrame:
    """Join `product_name` from `products` (null if unmatched) and place it after `sku_id`."""
    joined = df.join(products.select("sku_id", "product_name"), "sku_id", "left")
    return joined.select("sku_id", "product_name", *df.drop("sku_id").columns)


def unpivot_scored_forecasts(forecasts: DataFrame, models: Sequence[str]) -> DataFrame:
    """Unpivot to one row per series, date and `model`, dropping null actuals and forecasts."""
    renamed = forecasts.withColumnsRenamed(
        {forecast_of(model): model for model in models}
    )
    unpivoted = renamed.unpivot(
        [*SERIES_DAY_KEY, "actual"], list(models), "model", "forecast"
    )
    return unpivoted.dropna(subset=["actual", "forecast"])


def overall_accuracy(
    forecasts: DataFrame,
    models: Sequence[str],
    tolerance: float = metrics.MAPE_TOLERANCE,
) -> DataFrame:
    """Return one row of metrics per model, even if it has no forecasts.

    `list_no` is the model's 1-based position in `models`, and `is_best` flags the best model.
    """
    model_metrics = forecasts.agg(
        F.count("*").alias("n_rows"),
        *[
            F.struct(metrics.accuracy(forecast_of(model))).alias(model)
            for model in models
        ],
    )
    best_model = metrics.best_model(
        {model: F.col(model)["mape"] for model in models}, tolerance
    )
    return (
        model_metrics.withColumn("best", best_model)
        .unpivot(["n_rows", "best"], list(models), "model", "figures")
        .select(
            "model",
            F.array_position(F.lit(list(models)), F.col("model"))
            .cast("int")
            .alias("list_no"),
            "n_rows",
            "figures.*",
            F.col("model").eqNullSafe(F.col("best")).alias("is_best"),
        )
    )


def model_label_column(labels: Mapping[str, str]) -> Column:
    return F.coalesce(
        *[F.when(F.col("model") == model, label) for model, label in labels.items()]
    )


def _rollup_accuracy(
    forecasts: DataFrame,
    products: DataFrame,
    models: Sequence[str],
    levels: Sequence[str],
) -> DataFrame:
    """Compute a struct of `n_rows`, `mape`, `mae` and `rmse` per model for each level and group.

    Errors are pre-aggregated by series, so the product join and the grouping sets process one row
    per series rather than one per day.
    """
    series_aggs, metric_structs = [], []
    for model in models:
        error = metrics.error(forecast_of(model))
        error_pct = F.when(F.col("actual") > 0, metrics.error_pct(forecast_of(model)))
        partial_aggs = {
            "n": F.count(error),
            "absolute": F.sum(F.abs(error)),
            "squared": F.sum(error * error),
            "n_pct": F.count(error_pct),
            "pct": F.sum(error_pct),
        }
        series_aggs += [
            agg.alias(f"{model}_{name}") for name, agg in partial_aggs.items()
        ]
        totals = {name: F.sum(f"{model}_{name}") for name in partial_aggs}
        metric_structs.append(
            F.struct(
                sum_or_zero(f"{model}_n").alias("n_rows"),
                F.try_divide(totals["pct"], totals["n_pct"]).alias("mape"),
                F.try_divide(totals["absolute"], totals["n"]).alias("mae"),
                F.sqrt(F.try_divide(totals["squared"], totals["n"])).alias("rmse"),
            ).alias(model)
        )
    level = F.coalesce(
        *[F.when(F.grouping_id() == _grouping_id(name), name) for name in levels]
    )
    return (
        append_null_row(
            with_category(forecasts.groupBy(SERIES_KEY).agg(*series_aggs), products)
        )
        .groupingSets([LEVELS[name] for name in levels], *_DIMENSIONS)
        .agg(level.alias("level"), *metric_structs)
    )


def _grouping_id(level: str) -> int:
    """Return Spark's `grouping_id` for a level: a bitmask of the dimensions that it rolls up."""
    return int(
        "".join("0" if name in LEVELS[level] else "1" for name in _DIMENSIONS), 2
    )


def accuracy_at_all_levels(
    forecasts: DataFrame, products: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Evaluate each model on the days it forecast, at every aggregation level in `LEVELS`."""
    return (
        _rollup_accuracy(forecasts, products, models, list(LEVELS))
        .unpivot(["level", *_DIMENSIONS], list(models), "model", "figures")
        .select("model", "level", *_DIMENSIONS, "figures.*")
        .filter(F.col("n_rows") > 0)
        .fillna(ALL, _DIMENSIONS)
    )


def compare_models(
    forecasts: DataFrame,
    products: DataFrame,
    challenger: str,
    incumbent: str,
    margin: float = metrics.MAPE_TOLERANCE,
) -> DataFrame:
    """Compare two models on the days both forecast.

    The challenger wins a slice only if its MAPE is lower by more than `margin`.
    """
    models = [challenger, incumbent]
    common_days = forecasts.dropna(subset=["actual", *map(forecast_of, models)])
    n_rows = F.col(challenger)["n_rows"]
    rollup = _rollup_accuracy(
        common_days, products, models, [ALL, "sku", "category", "warehouse"]
    )
    slices = rollup.filter((n_rows > 0) | (F.col("level") == ALL))
    mape_improvement = F.col(incumbent)["mape"] - F.col(challenger)["mape"]
    return with_product_name(slices, products).select(
        "level",
        F.coalesce(*_DIMENSIONS, F.lit(ALL)).alias("slice"),
        "product_name",
        n_rows.alias("n_rows"),
        *[
            F.col(model)[metric].alias(f"{model}_{metric}")
            for model in models
            for metric in ("mape", "mae", "rmse")
        ],
        F.when(mape_improvement > margin, challenger)
        .otherwise(incumbent)
        .alias("winner"),
    )


def compare_week_and_day_ahead(forecasts: DataFrame) -> DataFrame:
    """Compare the 7-step and 1-step models on the days both forecast; the 1-step model wins ties."""
    regime_labels = {"gbt": "1-step", "multi": "7-step"}
    common_days = forecasts.dropna(subset=["actual", *map(forecast_of, regime_labels)])
    is_default_winner = F.isnull("mape") & (F.col("list_no") == 1)
    return overall_accuracy(common_days, list(regime_labels)).select(
        "model",
        model_label_column(regime_labels).alias("regime"),
        "n_rows",
        "mape",
        "mae",
        "rmse",
        (F.col("is_best") | is_default_winner).alias("is_winner"),
    )


def accuracy_by(
    scored: DataFrame, forecast_col: str, *group_cols: Column | str
) -> DataFrame:
    n_rows = F.count(metrics.error(forecast_col)).alias("n_rows")
    return scored.groupBy(*group_cols).agg(n_rows, *metrics.accuracy(forecast_col))


def accuracy_over_horizon(
    forecasts: DataFrame, first_day: date | None, regime_labels: Mapping[str, str]
) -> DataFrame:
    """Compute each model's accuracy per holdout day, with `first_day` as step 1."""
    step = (days_since(first_day) + 1).alias("step")
    scored = unpivot_scored_forecasts(forecasts, list(regime_labels))
    return accuracy_by(
        scored,
        "forecast",
        "model",
        step,
        model_label_column(regime_labels).alias("regime"),
    )


def series_accuracy(forecasts: DataFrame, forecast_col: str) -> DataFrame:
    """Compute accuracy and bias per series."""
    metric_cols = [
        metric.alias(name) for name, metric in _series_metrics(forecast_col).items()
    ]
    scored = forecasts.dropna(subset=["actual", forecast_col])
    return scored.groupBy(SERIES_KEY).agg(F.count("*").alias("n_rows"), *metric_cols)


def _series_metrics(forecast_col: str) -> dict[str, Column]:
    return {
        "mape": metrics.mape(forecast_col),
        "mae": metrics.mae(forecast_col),
        "avg_actual": F.avg("actual"),
        "avg_predicted": F.avg(F.when(F.isnotnull("actual"), F.col(forecast_col))),
        "mean_error": F.avg(metrics.error(forecast_col)),
    }


def mape_matrix(
    series_mapes: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Build a `mapes` array per product, ordered by warehouse name.

    Each element is that warehouse's MAPE rounded to two decimals, or null if it has none.
    """
    warehouse_rows = collect_bounded(
        warehouses.select("warehouse"), MAX_WAREHOUSES, "warehouses"
    )
    warehouse_names = F.lit(sorted(row.warehouse for row in warehouse_rows)).cast(
        "array<string>"
    )
    map_entry = F.when(
        F.array_contains(warehouse_names, F.col("warehouse")),
        F.struct("warehouse", F.bround("mape", 2)),
    )
    per_product = series_mapes.groupBy("sku_id").agg(
        F.map_from_entries(F.collect_list(map_entry)).alias("row")
    )
    mapes = F.transform(warehouse_names, lambda name: F.try_element_at("row", name))
    return with_product_name(
        per_product.select("sku_id", mapes.alias("mapes")), products
    )


def aggregate_by_series_and_overall(
    forecasts: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Aggregate per series and overall, labelled by `level`. The overall row is always present."""
    per_series = forecasts.groupBy(F.lit("series").alias("level"), *SERIES_KEY).agg(
        *agg_exprs
    )
    overall = forecasts.agg(
        *(F.lit(ALL).alias(name) for name in ("level", *SERIES_KEY)), *agg_exprs
    )
    return per_series.unionByName(overall)


def build_series_report(scored: DataFrame, week_forecasts: DataFrame) -> DataFrame:
    """Full outer join scored days with 7-step forecasts and add series-level metrics to each row."""
    overlay = week_forecasts.select(
        *SERIES_DAY_KEY, "multi_pred", F.lit(True).alias("in_overlay")
    )
    scored_date = F.when(F.isnotnull("predicted"), F.col(DATE))
    series_metrics = _series_metrics("predicted")
    return scored.join(overlay, SERIES_DAY_KEY, "full").select(
        *SERIES_DAY_KEY,
        F.min_by("product_name", scored_date)
        .over(full_series_window())
        .alias("product_name"),
        "actual",
        "predicted",
        *_error_columns("predicted"),
        "promotion",
        F.isnotnull("in_overlay").alias("in_overlay"),
        "multi_pred",
        *(
            metric.over(full_series_window()).alias(name)
            for name, metric in series_metrics.items()
        ),
    )


def compute_forecast_errors(forecasts: DataFrame, forecast_col: str) -> DataFrame:
    """Return each forecast with its step within the series, its error and the error's direction."""
    return forecasts.select(
        *SERIES_DAY_KEY,
        F.row_number().over(ordered_series_window()).alias("step"),
        "actual",
        F.col(forecast_col).alias("predicted"),
        *_error_columns(forecast_col),
    )


def _error_columns(forecast_col: str) -> list[Column]:
    error = metrics.error(forecast_col)
    return [
        error.alias("error"),
        metrics.error_pct(forecast_col).alias("error_pct"),
        F.when(error >= 0, "under").when(error < 0, "over").alias("direction"),
    ]


def error_distribution(forecasts: DataFrame, forecast_col: str) -> DataFrame:
    return compute_series_histograms(
        forecasts, metrics.error(forecast_col), ERROR_BINS, "n_rows"
    )


def error_quantiles(forecasts: DataFrame, models: Sequence[str]) -> DataFrame:
    """Compute approximate percentage error quantiles per model, by warehouse and overall."""
    group_by_level = F.create_map(
        F.lit("warehouse"), F.col("warehouse"), F.lit(ALL), F.lit(ALL)
    )
    errors = forecasts.filter(F.col("actual") > 0).select(
        F.explode(group_by_level).alias("level", "warehouse"),
        *[metrics.error_pct(forecast_of(model)).alias(model) for model in models],
    )
    error_cols = {model: F.col(model) for model in models}
    quantiles = sketch_quantiles(
        errors, ["level", "warehouse"], error_cols, ERROR_QUANTILES, "model"
    )
    return quantiles.select("model", "level", "warehouse", "n_values", *ERROR_QUANTILES)


def build_overlay_traces(holdout: DataFrame, week_forecasts: DataFrame) -> DataFrame:
    """Build the comparison chart's traces for the series and dates in the prediction file."""
    holdout_values = holdout.select(
        *SERIES_DAY_KEY, "actual", "gbt_pred", F.lit(True).alias("in_holdout")
    )
    return (
        week_forecasts.select(*SERIES_DAY_KEY, "multi_pred")
        .join(holdout_values, SERIES_DAY_KEY, "left")
        .withColumnsRenamed({"multi_pred": "multi", "gbt_pred": "gbt"})
        .unpivot(
            [*SERIES_DAY_KEY, "in_holdout"],
            ["multi", "actual", "gbt"],
            "trace",
            "units",
        )
        .filter(F.col("in_holdout") | (F.col("trace") == "multi"))
        .drop("in_holdout")
    )
