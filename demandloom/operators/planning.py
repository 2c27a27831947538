"""Compare planned demand and standard reorder policies with the actuals in the panel."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandloom.columns import DATE, SERIES_KEY, SERIES_DAY_KEY
from demandloom.functions.dates import date_literal, days_since
from demandloom.functions.stock import (
    seasonality_factor,
    standard_reorder_policy,
    trend_factor,
)
from demandloom.operators.joins import broadcast_if_small
from demandloom.operators.series import explode_histories

POLICY_COLUMNS = ["lead_time_days", "reorder_point", "reorder_qty"]


def with_base_units(
    series_df: DataFrame, products_df: DataFrame, warehouses_df: DataFrame
) -> DataFrame:
    """Add planned daily `base_units` and `category`, dropping series missing from either catalogue."""
    catalogue_df = products_df.select("sku_id", "category", "base_demand")
    return (
        series_df.join(broadcast_if_small(catalogue_df), "sku_id")
        .join(broadcast_if_small(warehouses_df), "warehouse")
        .withColumn("base_units", F.floor(F.col("base_demand") * F.col("demand_scale")))
        .drop("base_demand", "demand_scale")
    )


def project_demand(
    planned_histories_df: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Project demand as base units times trend and seasonality for each day in a series' history."""
    n_days = F.datediff(date_literal(end_date), date_literal(start_date)) + 1
    return (
        explode_histories(planned_histories_df)
        .select(
            *SERIES_DAY_KEY,
            "demand_units",
            "base_units",
            trend_factor(days_since(start_date), n_days).alias("trend"),
            seasonality_factor(F.col(DATE), F.col("category")).alias("season"),
        )
        .withColumn("projected", F.col("base_units") * F.col("trend") * F.col("season"))
    )


def get_current_policies(panel_df: DataFrame) -> DataFrame:
    """Return the reorder policy from each series' latest row."""
    return panel_df.groupBy(SERIES_KEY).agg(
        *[F.max_by(name, DATE).alias(name) for name in POLICY_COLUMNS]
    )


def compare_with_standard_policy(planned_policies_df: DataFrame) -> DataFrame:
    return planned_policies_df.select(
        *SERIES_KEY,
        "lead_time_days",
        F.col("reorder_point").alias("current_point"),
        F.col("reorder_qty").alias("current_qty"),
        "base_units",
    ).withColumns(standard_reorder_policy(F.col("base_units"), F.col("lead_time_days")))
