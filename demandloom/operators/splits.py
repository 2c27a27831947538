"""Time-based training, validation and test splits, defined relative to the latest date."""

from collections.abc import Mapping
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandloom.columns import DATE, SERIES_KEY
from demandloom.functions.arithmetic import sum_or_zero
from demandloom.functions.dates import DAYS_PER_WEEK, days_before

HOLDOUT_DAYS = 90
MULTI_HORIZON_DAYS = 180

# Minimum number of non-null demand values required for a per-series forecast.
MIN_HISTORY_DAYS = 30


class RelativeDateRange(NamedTuple):
    """An inclusive date range from `oldest` to `youngest` days before the latest date."""

    youngest: int
    oldest: int | None = None

    def of(self, latest_date: date | None) -> Column:
        """Return a predicate that is true for rows whose date is in the range."""
        within_upper_bound = F.col(DATE) <= days_before(latest_date, self.youngest)
        if self.oldest is None:
            return within_upper_bound
        return within_upper_bound & (
            F.col(DATE) >= days_before(latest_date, self.oldest)
        )


HOLDOUT = RelativeDateRange(0, HOLDOUT_DAYS - 1)
BEFORE_HOLDOUT = RelativeDateRange(HOLDOUT_DAYS)
TEST_WEEK = RelativeDateRange(0, DAYS_PER_WEEK - 1)
VALIDATION_WEEK = RelativeDateRange(DAYS_PER_WEEK, 2 * DAYS_PER_WEEK - 1)
LAST_TWO_WEEKS = RelativeDateRange(0, 2 * DAYS_PER_WEEK - 1)
MULTI_HORIZON_TRAINING = RelativeDateRange(DAYS_PER_WEEK, MULTI_HORIZON_DAYS)
MULTI_HORIZON_RANGE = RelativeDateRange(0, MULTI_HORIZON_DAYS)

NAMED_SPLITS = {
    "global_train": BEFORE_HOLDOUT,
    "global_test": HOLDOUT,
    "blend_train": RelativeDateRange(2 * DAYS_PER_WEEK),
    "blend_validation": VALIDATION_WEEK,
    "blend_test": TEST_WEEK,
    "multi_train": MULTI_HORIZON_TRAINING,
}


def get_holdout_cutoff(latest_date: date | None) -> date | None:
    """Return the last date before the holdout period."""
    return latest_date and latest_date - timedelta(HOLDOUT_DAYS)


def week_split_label(latest_date: date | None) -> Column:
    """Label a row as 'validation' or 'test', assuming it is from the last two weeks."""
    return F.when(TEST_WEEK.of(latest_date), "test").otherwise("validation")


def compute_split_sizes(
    daily_df: DataFrame,
    latest_date: date | None,
    splits: Mapping[str, RelativeDateRange],
) -> DataFrame:
    """Return the row count, series count and date range of each split, including empty splits.

    Splits may overlap.
    """
    series_aggs, split_aggs = [], []
    for name, date_range in splits.items():
        date_in_split = F.when(date_range.of(latest_date), F.col(DATE))
        series_aggs += [
            F.count(date_in_split).alias(f"{name}_rows"),
            F.min(date_in_split).alias(f"{name}_first"),
            F.max(date_in_split).alias(f"{name}_last"),
        ]
        split_aggs.append(
            F.struct(
                F.lit(name).alias("split_name"),
                sum_or_zero(f"{name}_rows").alias("n_rows"),
                F.count(f"{name}_first").alias("n_series"),
                F.min(f"{name}_first").alias("first_date"),
                F.max(f"{name}_last").alias("last_date"),
            )
        )
    sizes = (
        daily_df.groupBy(SERIES_KEY)
        .agg(*series_aggs)
        .agg(F.array(*split_aggs).alias("splits"))
    )
    return sizes.select(F.inline("splits"))


def check_sufficient_history(
    daily_df: DataFrame, latest_date: date | None
) -> DataFrame:
    """Report whether each series has enough training and holdout days for a per-series model."""
    test_date = F.when(HOLDOUT.of(latest_date), F.col(DATE))
    status = (
        F.when(F.col("train_days") < MIN_HISTORY_DAYS, "short_history")
        .when(F.col("test_days") == 0, "no_test_days")
        .otherwise("eligible")
    )
    day_counts = daily_df.groupBy(SERIES_KEY).agg(
        F.count(F.when(BEFORE_HOLDOUT.of(latest_date), F.col("demand_units"))).alias(
            "train_days"
        ),
        F.count(test_date).alias("test_days"),
        (F.datediff(F.max(test_date), F.min(test_date)) + 1).alias("horizon_days"),
    )
    return day_counts.withColumn("status", status)


def split_at_origins(
    histories: DataFrame, origins: list[Column], horizon: int
) -> DataFrame:
    """Split each history at the forecast origins, returning one row per series and `origin`.

    `past` holds the days with non-null demand up to and including the origin, and `future` holds
    the rows in the next `horizon` days. `has_history` indicates whether `past` is long enough to
    forecast from. Rows with an empty `future` are dropped.
    """

    def is_observed(day: Column) -> Column:
        return (day[DATE] <= F.col("origin")) & day["demand_units"].isNotNull()

    def is_in_horizon(day: Column) -> Column:
        return F.datediff(day[DATE], "origin").between(1, horizon)

    return (
        histories.withColumn("origin", F.explode(F.array(*origins)))
        .withColumn("future", F.filter("days", is_in_horizon))
        .filter(F.size("future") > 0)
        .select(
            *SERIES_KEY, "origin", F.filter("days", is_observed).alias("past"), "future"
        )
        .withColumn("has_history", F.size("past") >= MIN_HISTORY_DAYS)
    )


def explode_future_days(
    origin_splits: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Explode `future` into one row per day, with its forecast `step` and `actual` demand."""
    return (
        origin_splits.select(
            *SERIES_KEY, "origin", *passthrough_columns, F.inline("future")
        )
        .withColumn("step", F.datediff(DATE, "origin"))
        .withColumnRenamed("demand_units", "actual")
    )
