"""What-if jobs: planned promotions, planned demand and candidate reorder policies."""

from pyspark.sql import DataFrame, SparkSession

from demandloom.operators import planning, promotions, replay
from demandloom.operators.series import (
    get_date_range,
    deduplicate_series_days,
    build_series_histories,
)
from demandloom.sources.tables import read_panel, read_table


def _load_promotion_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    periods = read_table(spark, data_dir, "promo_periods")
    return promotions.build_promotion_calendar(
        periods, *get_date_range(read_panel(spark, data_dir))
    )


def _with_base_units(
    spark: SparkSession, data_dir: str, series: DataFrame
) -> DataFrame:
    products = read_table(spark, data_dir, "products")
    return planning.with_base_units(
        series, products, read_table(spark, data_dir, "warehouses")
    )


def promo_calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether a promotion was planned and whether one ran on each series day."""
    series_days = promotions.deduplicate_days_by_product(
        read_panel(spark, data_dir), "promotion"
    )
    return promotions.flag_planned_days(
        series_days, _load_promotion_calendar(spark, data_dir)
    )


def promo_uplift_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate demand for each series day assuming all planned promotions ran."""
    series_days = promotions.deduplicate_days_by_product(
        read_panel(spark, data_dir), "demand_units", "promotion"
    )
    return promotions.apply_planned_uplift(
        series_days, _load_promotion_calendar(spark, data_dir)
    )


def promo_lift_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's measured promotion lift with its planned uplift."""
    series_days = deduplicate_series_days(
        read_panel(spark, data_dir), "demand_units", "promotion"
    )
    return promotions.compute_lift_by_product(
        series_days, read_table(spark, data_dir, "promo_periods")
    )


def seasonal_trend_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project demand from base level, trend and seasonal rules, and compare it with actuals."""
    panel = read_panel(spark, data_dir)
    histories = _with_base_units(
        spark, data_dir, build_series_histories(panel, "demand_units")
    )
    return planning.project_demand(histories, *get_date_range(panel))


def policy_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' standard reorder point and quantity with its current policy."""
    current_policies = planning.get_current_policies(read_panel(spark, data_dir))
    return planning.compare_with_standard_policy(
        _with_base_units(spark, data_dir, current_policies)
    )


def policy_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each candidate policy's daily stock, lost units and orders on historical demand."""
    policies = read_table(spark, data_dir, "reorder_policies")
    histories = build_series_histories(read_panel(spark, data_dir), "demand_units")
    return replay.simulate_policies(policies, histories, "demand_units").drop(
        "scenario"
    )


def policy_replay_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate policy's lost units, stockout days, mean stock and orders."""
    policies = read_table(spark, data_dir, "reorder_policies")
    histories = build_series_histories(read_panel(spark, data_dir), "demand_units")
    return replay.compute_policy_kpis(
        replay.simulate_policy_totals(policies, histories, "demand_units")
    )


def best_policy_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' best candidate policy with its historical stockouts and stock levels."""
    policies = read_table(spark, data_dir, "reorder_policies")
    measure_columns = ["demand_units", "inventory_level", "stockout_units"]
    histories = replay.with_historical_metrics(
        build_series_histories(read_panel(spark, data_dir), *measure_columns)
    )
    return replay.select_best_policies(
        replay.simulate_policy_totals(policies, histories, "demand_units")
    )


def promo_stress_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate policy's losses on historical demand and with all planned promotions."""
    policies = read_table(spark, data_dir, "reorder_policies")
    scenarios = ["demand_units", "what_if_demand"]
    histories = build_series_histories(
        promo_uplift_what_if(spark, data_dir), *scenarios
    )
    totals = replay.simulate_policy_totals(policies, histories, *scenarios)
    return replay.compare_scenarios(totals, "what_if_demand")
