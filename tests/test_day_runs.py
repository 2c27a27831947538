from demandloom.operators.features import build_features, get_feature_days
from demandloom.plans.baselines import rolling_origin_backtest
from demandloom.plans.panel import series_gaps
from tests.comparison import assert_same_rows
from tests.rows import day, create_df, append_to_tables, series
from tests.test_sorting import get_query_plan


def test_backtest_spans_date_gap_without_sort(spark, tmp_path, capsys):
    panel = series([2] * 30, age=70) + series([5] * 3)
    accuracy_df = rolling_origin_backtest(
        spark, append_to_tables(tmp_path, inventory_days=panel * 2)
    )
    assert "Sort " not in get_query_plan(accuracy_df, capsys)
    expected = [(day(7), model, 1, 3, 60.0, 3.0, 3.0) for model in ("mean_28", "naive")]
    assert sorted(accuracy_df.collect()) == expected


def test_get_feature_days_avoids_collect_set(spark, capsys):
    demands = (
        [1] * 28 + [None, None] + [1] * 27 + [None] + [1] * 140 + [None] + [1] * 20
    )
    panel_df = create_df(
        spark, "inventory_days", series(demands, age=50) + series([1] * 12) * 2
    )
    feature_days_df = get_feature_days(panel_df, "category")
    assert "collect_set" not in get_query_plan(feature_days_df, capsys)
    assert_same_rows(
        feature_days_df, build_features(panel_df).select(feature_days_df.columns)
    )
    assert feature_days_df.count() == 1 + 113 + 4


def test_series_gaps_avoids_collect_set(spark, tmp_path, capsys):
    alternate_days = [row for age in range(0, 140, 2) for row in series([1], age=age)]
    panel = series([1] * 200, age=300) + alternate_days * 2
    gaps_df = series_gaps(spark, append_to_tables(tmp_path, inventory_days=panel))
    assert "collect_set" not in get_query_plan(gaps_df, capsys)
    expected = [(day(299), day(139), 161)] + [
        (day(age), day(age), 1) for age in range(137, 0, -2)
    ]
    assert sorted(gaps_df.drop("sku_id", "warehouse").collect()) == expected
