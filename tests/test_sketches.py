"""Tests that approximate results stay within their documented error bounds."""

import numpy as np
import pandas as pd
from demandloom.plans.accuracy import approx_error_quantiles
from demandloom.plans.demand import approx_active_skus
from tests.awkward_tables import make_edge_case_panel
from tests.comparison import run_sql
from tests.rows import append_to_tables, series


def assert_quantiles(df, groups, levels, tolerance):
    """Assert that each group's quantile estimates have a rank error within `tolerance`.

    Each row of `df` holds the group key, the value count and one estimate per quantile level.
    """
    estimates = {
        row[: -len(levels) - 1]: row[-len(levels) - 1 :] for row in df.collect()
    }
    groups = {key: values.dropna() for key, values in groups.items() if values.count()}
    assert estimates.keys() == groups.keys()
    for key, (n_values, *quantiles) in estimates.items():
        assert n_values == len(groups[key])
        assert quantiles == sorted(quantiles)
        for level, quantile in zip(levels, quantiles):
            assert np.mean(groups[key] < quantile) <= level + tolerance
            assert np.mean(groups[key] <= quantile) >= level - tolerance


def test_error_quantiles_within_tolerance(spark, awkward_dir):
    forecasts = run_sql(
        "SELECT DISTINCT * FROM holdout_forecasts WHERE actual > 0", awkward_dir
    )
    forecasts, groups = forecasts.to_pandas(), {}
    for model in ("gbt", "seasonal"):
        errors = (
            100.0
            * (forecasts.actual - forecasts[f"{model}_pred"]).abs()
            / forecasts.actual
        )
        groups[model, "all", "all"] = errors
        for warehouse, warehouse_errors in errors.groupby(forecasts.warehouse):
            groups[model, "warehouse", warehouse] = warehouse_errors
    assert_quantiles(
        approx_error_quantiles(spark, awkward_dir), groups, (0.5, 0.9, 0.99), 0.005
    )


def test_error_quantiles_within_tolerance_beyond_sketch_capacity(spark, tmp_path):
    errors = pd.Series(np.random.default_rng(0).lognormal(size=150_000))
    forecasts = pd.DataFrame(
        {"warehouse": "North", "actual": 100, "gbt_pred": 100 + errors}
    )
    forecasts.to_parquet(tmp_path / "holdout_forecasts.parquet", row_group_size=10_000)
    groups = {("gbt", "all", "all"): errors, ("gbt", "warehouse", "North"): errors}
    assert_quantiles(
        approx_error_quantiles(spark, str(tmp_path)), groups, (0.5, 0.9, 0.99), 0.005
    )


def test_active_sku_counts_within_tolerance(spark, tmp_path):
    high_cardinality_rows = [
        row for i in range(20_000) for row in series([i % 3], f"P{i}", age=i % 60)
    ]
    data_dir = append_to_tables(
        tmp_path, inventory_days=make_edge_case_panel() + high_cardinality_rows
    )
    exact_sql = """
        SELECT
            ['warehouse_month', 'warehouse', 'month', 'all'][grouping(warehouse, month) + 1],
            coalesce(warehouse, 'all'),
            coalesce(month, 'all'),
            count(DISTINCT sku_id) FILTER (demand_units > 0),
            count(DISTINCT sku_id) FILTER (stockout_units > 0)
        FROM (SELECT *, strftime(demand_date, '%Y-%m') AS month FROM inventory_days)
        GROUP BY CUBE (warehouse, month)
    """
    exact_rows = sorted(
        tuple(row.values()) for row in run_sql(exact_sql, data_dir).to_pylist()
    )
    approx_rows = sorted(approx_active_skus(spark, data_dir).collect())

    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows):
        for estimate, count in zip(approx_row[3:], exact_row[3:]):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)
