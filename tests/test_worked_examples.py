"""Tests that run jobs on small inputs and compare the output with hand-computed results."""

import pytest

from demandloom.cli import find_jobs
from tests.rows import day, append_to_tables, series


@pytest.fixture
def run(spark, tmp_path):
    def collect_sorted_rows(job_name, **tables):
        return sorted(
            map(
                tuple,
                find_jobs()[job_name](
                    spark, append_to_tables(tmp_path, **tables)
                ).collect(),
            )
        )

    return collect_sorted_rows


def make_records(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def make_archived_forecasts(*rows):
    columns = "demand_date sku_id actual gbt_pred seasonal_pred multi_pred"
    return [row | {"warehouse": "North"} for row in make_records(columns, *rows)]


def policies(*rows):
    columns = "policy_id reorder_point reorder_qty lead_time_days"
    return [
        row | {"sku_id": "A", "warehouse": "North"}
        for row in make_records(columns, *rows)
    ]


def test_week_forecast_audit(run):
    panel = series([5] * 10) + series([1, 2, 3], "B")
    forecasts = series([5] * 7, multi_pred=4.0) * 2 + series(
        [9, 3], "B", multi_pred=[1.0, None]
    )
    forecasts += series([1], "C", age=30, multi_pred=1.0)
    assert run(
        "week_forecast_audit", inventory_days=panel, week_forecasts=forecasts
    ) == [
        ("A", "North", 7, 7, 0, 0, True),
        ("B", "North", 3, 1, 0, 1, False),
        ("C", "North", 0, 0, 1, 0, False),
    ]


def test_panel_numeric_profile(run):
    panel = series([1, 2, None, 4, 9], inventory_level=[7, None, None, None, None])
    profile = {
        row[0]: row[1:]
        for row in run("panel_numeric_profile", inventory_days=panel * 2)
    }
    assert profile["demand_units"] == pytest.approx(
        (4, 4, (38 / 3) ** 0.5, 1, 1.75, 3, 5.25, 9)
    )
    assert profile["inventory_level"] == (1, 7, None, 7, 7, 7, 7, 7)
    assert profile["shelf_life_days"] == (0, *[None] * 7)


def test_best_policy_per_series(run):
    # Daily closing stock is [5, 1, 0, 0] with 7 units lost for policy 1, [8, 4, 8, 4] for
    # policies 2 and 3, and [20, 16, 12, 8] for policy 4.
    candidates = policies(
        (1, 0, 5, 3), (3, 4, 8, 1), (2, 4, 8, 1), (4, 0, 20, 1), (5, 4, 0, 1)
    )
    panel = series(
        [4] * 4, inventory_level=[10, None, 20, 0], stockout_units=[0, 1, 0, 2]
    )
    assert run(
        "best_policy_per_series", inventory_days=panel * 2, reorder_policies=candidates
    ) == [("A", "North", 4, 2, 0, 6.0, 3, 10.0, 3)]


def test_promo_stress_replay(run):
    # Day 2 is already on promotion, so uplifted demand is [6, 4, 6, 6] against 10 units in stock.
    promos = make_records(
        "promo_id sku_id start_date n_days uplift", (1, "A", day(3), 4, 1.5)
    )
    assert run(
        "promo_stress_replay",
        inventory_days=series([4] * 4, promotion=[0, 1, 0, 0]),
        promo_periods=promos,
        reorder_policies=policies((1, 0, 10, 5)),
    ) == [(1, "A", "North", 6, 2, 1, 6, 1)]
