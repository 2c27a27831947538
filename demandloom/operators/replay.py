"""Simulate candidate reorder policies against historical demand.

A policy orders a fixed quantity whenever stock is at or below its reorder point and no order is
outstanding. Unmet demand is lost rather than backordered.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandloom.arrow_batches import (
    matrix_to_list_column,
    list_column_to_numpy,
    map_arrow_batches,
)
from demandloom.columns import DATE, SERIES_KEY
from demandloom.functions.arithmetic import sum_or_zero
from demandloom.operators.joins import salted_join

POLICY_KEY = ["policy_id", *SERIES_KEY]
_POLICY_PARAMETERS = ["reorder_point", "reorder_qty", "lead_time_days"]
_LEDGER_COLUMNS = ["demand", "received", "served", "lost", "stock", "ordered"]
_SIMULATION_INPUT_COLUMNS = [*_POLICY_PARAMETERS, "dates", "units"]
_TOTAL_COLUMNS = [*_LEDGER_COLUMNS, "n_days", "stockout_days", "end_stock"]
_POLICIES_PER_BATCH = 1024


def simulate_policies(
    policies: DataFrame, histories: DataFrame, *scenarios: str
) -> DataFrame:
    """Return one row per valid policy, `scenario` and calendar day of the policy's series.

    Each scenario names a demand column in `histories`. Missing, null and negative demand count as 0.
    """
    ledgers = map_arrow_batches(
        _build_simulation_inputs(policies, histories, scenarios).withColumn(
            "first_date", F.get("dates", 0)
        ),
        _simulate_batch_daily,
        inputs=_SIMULATION_INPUT_COLUMNS,
        keep=[*POLICY_KEY, "scenario", "first_date"],
        adds=", ".join(f"{name} array<bigint>" for name in _LEDGER_COLUMNS),
        batch_rows=_POLICIES_PER_BATCH,
    )
    return (
        ledgers.withColumn(
            "day_no", F.explode(F.sequence(F.lit(0), F.size("demand") - 1))
        )
        .select(
            "policy_id",
            F.date_add("first_date", "day_no").alias(DATE),
            *SERIES_KEY,
            *[F.get(name, "day_no").alias(name) for name in _LEDGER_COLUMNS],
            "scenario",
        )
        .withColumn("ordered", F.col("ordered").cast("int"))
    )


def simulate_policy_totals(
    policies: DataFrame, histories: DataFrame, *scenarios: str
) -> DataFrame:
    """Return simulation totals per policy and `scenario`, with the other columns of `histories`.

    Unlike `simulate_policies`, this aggregates inside the simulation task, so daily rows are never
    materialized.
    """
    return map_arrow_batches(
        _build_simulation_inputs(policies, histories, scenarios),
        _simulate_batch_totals,
        inputs=_SIMULATION_INPUT_COLUMNS,
        keep=["policy_id", *histories.drop("days").columns, "scenario"],
        adds=", ".join(f"{name} bigint" for name in _TOTAL_COLUMNS),
        batch_rows=_POLICIES_PER_BATCH,
    )


def _build_simulation_inputs(
    policies: DataFrame, histories: DataFrame, scenarios: tuple[str, ...]
) -> DataFrame:
    """Return one row per valid policy and `scenario`, with its demand as `dates` and `units` arrays.

    Days must be simulated sequentially, but policies are independent. Each policy therefore gets a
    copy of its series' history, and a salted join spreads skewed series across the cluster.
    """
    valid_policies = policies.filter(
        (F.col("reorder_qty") >= 1) & (F.col("lead_time_days") >= 1)
    )
    demands = F.array([f"days.{scenario}" for scenario in scenarios])
    series_demand = histories.select(
        *histories.drop("days").columns,
        F.col(f"days.{DATE}").alias("dates"),
        F.map_from_arrays(F.lit(list(scenarios)), demands).alias("demands"),
    )
    joined = salted_join(valid_policies, series_demand, SERIES_KEY, salt="policy_id")
    return joined.select("*", F.explode("demands").alias("scenario", "units"))


def _simulate_batch_daily(batch: pa.RecordBatch) -> list[pa.Array]:
    demand, n_days = _build_demand_matrix(batch)
    day_dtype = np.dtype((np.int64, (len(_LEDGER_COLUMNS), batch.num_rows)))
    ledger = np.fromiter(_iter_daily_ledger(batch, demand), day_dtype, len(demand))
    return [
        matrix_to_list_column(values, n_days) for values in ledger.transpose(1, 2, 0)
    ]


def _simulate_batch_totals(batch: pa.RecordBatch) -> list[pa.Array]:
    demand, n_days = _build_demand_matrix(batch)
    sums = np.zeros((len(_LEDGER_COLUMNS), batch.num_rows), dtype=np.int64)
    stockout_days, end_stock = np.zeros_like(sums[:2])
    for day, entries in enumerate(_iter_daily_ledger(batch, demand)):
        is_active = day < n_days
        sums += entries * is_active
        stockout_days += is_active & (entries[_LEDGER_COLUMNS.index("lost")] > 0)
        np.copyto(end_stock, entries[_LEDGER_COLUMNS.index("stock")], where=is_active)
    return list(map(pa.array, [*sums, n_days, stockout_days, end_stock]))


def _build_demand_matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the (calendar day, policy) demand matrix and the number of days for each policy."""
    day_offsets = [
        (dates - dates[0]).astype(np.int32)
        for dates in list_column_to_numpy(batch["dates"])
    ]
    n_days = np.array([offsets[-1] + 1 for offsets in day_offsets], dtype=np.int64)
    demand = np.zeros((n_days.max(), batch.num_rows), dtype=np.int64)
    for policy_idx, (offsets, units) in enumerate(
        zip(day_offsets, list_column_to_numpy(batch["units"]))
    ):
        demand[offsets, policy_idx] = np.maximum(units, 0)
    return demand, n_days


def _iter_daily_ledger(
    batch: pa.RecordBatch, demand: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a (ledger column, policy) array for each day, vectorized across all policies."""
    reorder_point, reorder_qty, lead_time = (
        batch[name].to_numpy() for name in _POLICY_PARAMETERS
    )
    stock = reorder_qty.astype(np.int64)
    has_open_order = np.zeros(batch.num_rows, dtype=bool)
    order_day = np.zeros_like(stock)
    zeros = np.zeros_like(stock)

    # The first day only sets the opening stock.
    yield np.array([demand[0], zeros, zeros, zeros, stock, zeros])
    for day in range(1, len(demand)):
        is_delivery_day = has_open_order & (day - order_day == lead_time)
        has_open_order ^= is_delivery_day
        received = reorder_qty * is_delivery_day
        served = np.minimum(stock + received, demand[day])
        stock += received - served
        should_reorder = ~has_open_order & (stock <= reorder_point)
        order_day[should_reorder] = day
        has_open_order |= should_reorder
        yield np.array(
            [demand[day], received, served, demand[day] - served, stock, should_reorder]
        )


def compute_policy_kpis(totals: DataFrame) -> DataFrame:
    """Compute service level, stock and ordering KPIs for each policy."""
    return totals.select(
        *POLICY_KEY,
        "n_days",
        F.col("served").alias("served_units"),
        F.col("lost").alias("lost_units"),
        "stockout_days",
        (100.0 * F.col("stockout_days") / F.col("n_days")).alias("stockout_day_pct"),
        _mean_stock(),
        "end_stock",
        F.col("ordered").alias("orders_placed"),
    )


def _mean_stock() -> Column:
    return (F.col("stock") / F.col("n_days")).alias("mean_stock")


def with_historical_metrics(histories: DataFrame) -> DataFrame:
    """Add the historical lost units and mean stock of each series."""

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)

    inventory_levels = F.array_compact("days.inventory_level")
    return histories.withColumns(
        {
            "recorded_lost_units": array_sum(F.array_compact("days.stockout_units")),
            "recorded_mean_stock": F.try_divide(
                array_sum(inventory_levels), F.size(inventory_levels)
            ),
        }
    )


def select_best_policies(totals: DataFrame) -> DataFrame:
    """Select the best policy for each series and compare it with the historical metrics.

    Policies are ranked by fewest lost units, then by lowest mean stock.
    """
    historical_columns = ["recorded_lost_units", "recorded_mean_stock"]
    ranking_key = F.struct(
        F.col("lost").alias("lost_units"), _mean_stock(), "policy_id"
    )
    best_policies = totals.groupBy(*SERIES_KEY, *historical_columns).agg(
        F.count("*").alias("n_candidates"), F.min(ranking_key).alias("best")
    )
    return best_policies.select(
        *SERIES_KEY,
        "n_candidates",
        "best.policy_id",
        "best.lost_units",
        "best.mean_stock",
        *historical_columns,
        (F.col("recorded_lost_units") - F.col("best.lost_units")).alias("units_saved"),
    )


def compare_scenarios(totals: DataFrame, stressed_scenario: str) -> DataFrame:
    """Compare each policy's lost units and stockout days in the stressed and baseline scenarios."""
    is_stressed = F.col("scenario") == stressed_scenario
    demand = F.col("demand")
    lost = F.col("lost")
    stockout_days = F.col("stockout_days")
    return totals.groupBy(POLICY_KEY).agg(
        F.sum(F.when(is_stressed, demand).otherwise(-demand)).alias("extra_demand"),
        sum_or_zero(F.when(~is_stressed, lost)).alias("lost_units"),
        sum_or_zero(F.when(~is_stressed, stockout_days)).alias("stockout_days"),
        sum_or_zero(F.when(is_stressed, lost)).alias("stressed_lost_units"),
        sum_or_zero(F.when(is_stressed, stockout_days)).alias("stressed_stockout_days"),
    )
