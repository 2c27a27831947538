import random
import statistics
from fractions import Fraction

import pytest

from demandloom.operators import features
from demandloom.operators.rolling import HISTORY_FEATURES
from demandloom.operators.splits import RelativeDateRange
from demandloom.sources.tables import read_panel
from tests.comparison import assert_same_rows
from tests.rows import LAST_DAY, day, create_df, series


def collect_feature_rows(spark, rows):
    features_df = features.build_features(create_df(spark, "inventory_days", rows))
    return features_df.orderBy("sku_id", "warehouse", "demand_date").collect()


@pytest.mark.parametrize("level", [0, 10**9])
def test_rolling_features_match_exact_arithmetic(spark, level):
    rng = random.Random(1)
    demands = [level + rng.randint(0, 16) for _ in range(150)]
    rows = collect_feature_rows(spark, series(demands, inventory_level=1001))

    assert len(rows) == len(demands) - 28
    for index, row in enumerate(rows, 28):
        means = {}
        for window_size in (7, 14, 28):
            window = demands[index - window_size : index]
            means[window_size] = round(Fraction(sum(window), window_size), 2)
            assert row[f"demand_lag_{window_size}d"] == window[0]
            assert row[f"demand_roll_mean_{window_size}d"] == float(means[window_size])
            assert row[f"demand_roll_std_{window_size}d"] == round(
                statistics.stdev(window), 2
            )
            assert row[f"demand_roll_min_{window_size}d"] == min(window)
            assert row[f"demand_roll_max_{window_size}d"] == max(window)
        assert row.demand_momentum == float(round(means[7] / means[28], 3))
        assert row.stock_cover_7d == float(round(1001 / means[7], 2))


def test_history_features_do_not_leak_current_day_or_other_series(spark):
    baseline = collect_feature_rows(spark, series([*range(28), 5]))[0]
    perturbed = collect_feature_rows(
        spark, series([*range(28), 900]) + series([77] * 40, "A", "South")
    )[0]
    assert [baseline[name] for name in HISTORY_FEATURES] == [
        perturbed[name] for name in HISTORY_FEATURES
    ]


def test_null_demand_keeps_its_row_and_drops_next_28_rows(spark):
    rows = collect_feature_rows(
        spark, series([1] * 28 + [None] + [1] * 29) + series([1] * 28, "short")
    )
    assert [(row.demand_date, row.demand_units) for row in rows] == [
        (day(29), None),
        (day(0), 1),
    ]


@pytest.mark.parametrize("oldest", [0, 13, 89])
def test_recent_features_match_filtered_full_features(spark, awkward_dir, oldest):
    panel_df = read_panel(spark, awkward_dir)
    date_range = RelativeDateRange(0, oldest)
    expected_df = features.build_features(panel_df).filter(date_range.of(LAST_DAY))
    assert_same_rows(
        features.build_recent_features(panel_df, LAST_DAY, date_range), expected_df
    )


def test_feature_date_bounds_ignore_short_series_at_panel_start_and_end(spark):
    rows = (
        series([1], "first", age=500)
        + series([1] * 40, age=100)
        + series([1] * 5, "last")
    )
    panel_df = create_df(spark, "inventory_days", rows)
    assert features.get_earliest_feature_date(panel_df) == day(111)
    assert features.get_latest_feature_date(panel_df) == day(100)
