"""Baseline forecasts that require no training, used as benchmarks for trained models."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandloom.columns import DATE, SERIES_DAY_KEY
from demandloom.functions import metrics
from demandloom.functions.arithmetic import sum_columns, array_mean, as_indicator
from demandloom.functions.dates import DAYS_PER_WEEK, date_literal, days_before
from demandloom.operators.accuracy import accuracy_by
from demandloom.operators.series import build_series_histories
from demandloom.operators.splits import (
    HOLDOUT_DAYS,
    MIN_HISTORY_DAYS,
    split_at_origins,
    explode_future_days,
)

LONG_MEAN_ROWS = 28

# Maps each baseline model name to the feature column used as its one-day-ahead forecast.
ONE_STEP_BASELINES = {
    "lag_7": "demand_lag_7d",
    "mean_7": "demand_roll_mean_7d",
    "mean_28": "demand_roll_mean_28d",
}


def forecast_holdout(histories: DataFrame, latest_date: date | None) -> DataFrame:
    """Compute seasonal-naive and moving-average holdout forecasts from the preceding history."""
    split_histories = split_at_origins(
        histories, [days_before(latest_date, HOLDOUT_DAYS)], HOLDOUT_DAYS
    )
    past_demand = F.col("past.demand_units")
    weekdays_newest_first = F.reverse(
        F.transform(f"past.{DATE}", lambda day: F.weekday(day))
    )

    def latest_demand_on(weekday: int) -> Column:
        offset_from_end = F.nullif(
            F.array_position("weekdays", weekday).cast("int"), F.lit(0)
        )
        return F.coalesce(
            F.element_at(past_demand, -offset_from_end).cast("double"), F.lit(0.0)
        )

    baseline_cols = {
        "by_weekday": F.array(
            [latest_demand_on(weekday) for weekday in range(DAYS_PER_WEEK)]
        ),
        "mean7_pred": array_mean(F.slice(past_demand, -DAYS_PER_WEEK, DAYS_PER_WEEK)),
        "mean28_pred": array_mean(
            F.slice(past_demand, -LONG_MEAN_ROWS, LONG_MEAN_ROWS)
        ),
    }
    series_baselines = (
        split_histories.filter("has_history")
        .withColumn("weekdays", weekdays_newest_first)
        .withColumns(baseline_cols)
    )
    return explode_future_days(series_baselines, *baseline_cols).select(
        *SERIES_DAY_KEY,
        "step",
        "actual",
        F.get("by_weekday", F.weekday(DATE)).alias("naive_pred"),
        "mean7_pred",
        "mean28_pred",
    )


def one_step_accuracy(features: DataFrame) -> DataFrame:
    """Compute the accuracy by category of lag and rolling-mean features used as forecasts."""
    forecasts = features.filter(F.isnotnull("demand_units")).select(
        "category",
        F.col("demand_units").alias("actual"),
        *[
            F.col(name).cast("double").alias(model)
            for model, name in ONE_STEP_BASELINES.items()
        ],
    )
    scored = forecasts.unpivot(["category", "actual"], None, "model", "forecast")
    return accuracy_by(scored, "forecast", "model", "category")


def backtest_weekly_forecasts(panel: DataFrame, latest_date: date | None) -> DataFrame:
    """Compute the accuracy of one-week forecasts from every weekly origin before `latest_date`.

    The weeks don't overlap, so each row is scored from exactly one origin, whose history is all
    rows before the week's first row. A single pass over each series covers all origins.
    """
    row_index = F.col("place")
    origin_date = F.col("origin_date")

    def horizon_step(day: Column) -> Column:
        return DAYS_PER_WEEK - F.pmod(
            F.datediff(date_literal(latest_date), day), F.lit(DAYS_PER_WEEK)
        )

    # Look up history by array index, which avoids a sort and keeps one series in memory at a time.
    histories = build_series_histories(
        panel.filter(F.isnotnull("demand_units")), "demand_units"
    ).select(
        F.col(f"days.{DATE}").alias("dates"),
        F.col("days.demand_units").alias("demands"),
        F.transform(f"days.{DATE}", horizon_step).alias("steps"),
    )
    indices = F.sequence(F.lit(0), F.size("steps") - 1)
    indices_by_weekday = F.transform(
        F.sequence(F.lit(1), F.lit(DAYS_PER_WEEK)),
        lambda step: F.filter(indices, lambda index: F.get("steps", index) == step),
    )
    same_week_flags = [
        (F.get("dates", row_index - lag) > origin_date)
        for lag in range(1, DAYS_PER_WEEK)
    ]
    history_length = row_index - sum_columns(
        as_indicator(flag.eqNullSafe(True)) for flag in same_week_flags
    )
    recent_demands = [
        F.get("demands", F.col("known") - lag) for lag in range(1, LONG_MEAN_ROWS + 1)
    ]
    seasonal_naive = F.get("demands", F.get("same_weekday", F.col("turn") - 1))
    return (
        histories.withColumn("same_weekday", F.explode(indices_by_weekday))
        .select("*", F.posexplode("same_weekday").alias("turn", "place"))
        .withColumn(
            "origin_date",
            F.date_sub(F.get("dates", row_index), F.get("steps", row_index)),
        )
        .withColumn("known", history_length)
        .filter(F.get("dates", MIN_HISTORY_DAYS - 1) <= origin_date)
        .select(
            "origin_date",
            (F.col("known") == row_index).alias("opens_week"),
            F.get("demands", row_index).alias("actual"),
            F.coalesce(seasonal_naive, F.lit(0)).cast("double").alias("naive"),
            (sum_columns(recent_demands) / LONG_MEAN_ROWS).alias("mean_28"),
        )
        .unpivot(
            ["origin_date", "opens_week", "actual"],
            ["naive", "mean_28"],
            "model",
            "forecast",
        )
        .groupBy("origin_date", "model")
        .agg(
            F.count_if("opens_week").alias("n_series"),
            F.count("*").alias("n_rows"),
            *metrics.accuracy("forecast"),
        )
    )
