"""Tests for saved-model scoring and SHAP values against brute-force reference implementations."""

import math
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandloom.arrow_batches import create_small_dataframe
from demandloom.models.saved_model import MissingFeatureError, SavedModel
from demandloom.models.trees import Forest, Leaf, Split
from demandloom.operators.features import build_features
from demandloom.plans.scoring import forecast_series_view, recursive_week_forecast
from demandloom.sources.tables import read_panel
from demandloom.sql_definitions import load_sql_definition
from tests.awkward_tables import TREES, make_edge_case_panel
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    MODEL_INPUTS,
    day,
    create_df,
    append_to_tables,
    model_features,
    tree_nodes,
)

N_FEATURES = 4


def split(feature, threshold, null_goes_left, left, right):
    return Split(
        feature, threshold, None, null_goes_left, left, right, left.cover + right.cover
    )


trees = st.recursive(
    st.builds(Leaf, st.integers(-9, 9).map(float), st.integers(1, 50)),
    lambda subtrees: st.builds(
        split,
        st.integers(0, N_FEATURES - 1),
        st.integers(0, 3),
        st.booleans(),
        subtrees,
        subtrees,
    ),
    max_leaves=12,
)
values = st.sampled_from([0.0, 1.0, 2.0, 3.0, 4.0, math.nan])


def expected_tree_value(node, row, known_features):
    if isinstance(node, Leaf):
        return node.value
    if node.feature not in known_features:
        children = (node.left, node.right)
        return (
            sum(
                child.cover * expected_tree_value(child, row, known_features)
                for child in children
            )
            / node.cover
        )
    value = row[node.feature]
    goes_left = node.null_goes_left if math.isnan(value) else value <= node.threshold
    return expected_tree_value(
        node.left if goes_left else node.right, row, known_features
    )


def assert_exact_contributions(tree, row):
    features = range(len(row))
    forest = Forest([tree])
    batch = np.array([row]).T
    expected = [
        sum(
            (
                expected_tree_value(tree, row, {*subset, feature})
                - expected_tree_value(tree, row, subset)
            )
            / (len(row) * math.comb(len(row) - 1, size))
            for size in features
            for subset in combinations(set(features) - {feature}, size)
        )
        for feature in features
    ]
    assert forest.contributions(batch)[:, 0] == pytest.approx(expected, abs=1e-10)
    assert forest.base_value == pytest.approx(expected_tree_value(tree, row, ()))
    assert forest.predict(batch)[0] == expected_tree_value(tree, row, features)


@settings(deadline=None, derandomize=True)
@given(trees, st.lists(values, min_size=N_FEATURES, max_size=N_FEATURES))
def test_contributions_are_shapley_values(tree, row):
    assert_exact_contributions(tree, row)


def test_contributions_are_exact_for_paths_too_deep_for_lookup_table():
    tree = Leaf(100.0, 3)
    for feature in range(11):
        tree = split(feature, 1, False, tree, Leaf(float(feature), 2 + feature))
    assert_exact_contributions(tree, [2.0] + [0.0] * 10)


def test_score_raises_error_listing_missing_features(spark, awkward_dir):
    features_df = build_features(read_panel(spark, awkward_dir)).drop("demand_momentum")
    with pytest.raises(MissingFeatureError, match="demand_momentum"):
        SavedModel.load(spark, awkward_dir).score(features_df, [])


def test_categorical_split_routes_null_and_unlisted_values_separately(spark):
    model = SavedModel.from_tables(
        create_df(spark, "model_features", model_features(["category"])),
        create_df(
            spark,
            "tree_nodes",
            tree_nodes(("category", ["Toys"], True, (1.0, 1), (-2.0, 1))),
        ),
    )
    df = create_small_dataframe(
        spark, [("Toys",), ("toys",), (None,)], "category string"
    )
    scored_rows = model.score(df, ["category"]).collect()
    assert set(map(tuple, scored_rows)) == {
        ("Toys", 1, 1),
        ("toys", -2, 0),
        (None, 1, 1),
    }


def test_recursive_forecast_matches_rescoring_panel_updated_with_predictions(
    spark, tmp_path
):
    stumps = [
        (name, threshold, False, (0.0, 1), (0.01 * index, 1))
        for index, name in enumerate(MODEL_INPUTS[3:], 1)
        for threshold in (0.05, 1.0, 8.0, 13.0, 25.0)
    ]
    model_tables = {
        "model_features": model_features(),
        "tree_nodes": tree_nodes(*TREES, *stumps),
    }
    data_dir = append_to_tables(
        tmp_path / "recorded", inventory_days=make_edge_case_panel(), **model_tables
    )
    forecasts = recursive_week_forecast(spark, data_dir).collect()
    # B/North has a null in the forecast week, which is allowed; B/South has too little history.
    forecast_series = {f"{row.sku_id} {row.warehouse}" for row in forecasts}
    assert forecast_series == {
        "A North",
        "A South",
        "B North",
        "é North",
        "zero North",
        "all all",
    }

    panel = {
        (row["demand_date"], row["sku_id"], row["warehouse"]): row
        for row in make_edge_case_panel()
    }
    for row in forecasts:
        assert (row.demand_date, row.actual) == (
            day(7 - row.step),
            panel[row[:3]]["demand_units"],
        )
        panel[row[:3]] |= {
            "demand_units": round(row.predicted),
            "inventory_level": panel[day(7), row.sku_id, row.warehouse][
                "inventory_level"
            ],
            "stockout_units": 0,
        }
    updated_dir = append_to_tables(
        tmp_path / "altered", inventory_days=list(panel.values()), **model_tables
    )
    rescored_rows = run_sql(
        load_sql_definition("score_saved_model"), updated_dir
    ).to_pylist()
    expected = {tuple(row.values())[:3]: row["predicted"] for row in rescored_rows}
    assert [row.predicted for row in forecasts] == pytest.approx(
        [expected[row[:3]] for row in forecasts]
    )


def test_single_series_view_matches_full_scoring(spark, awkward_dir):
    expected_sql = f"""
        SELECT demand_date, predicted, actual - predicted AS error, multi_pred
        FROM ({load_sql_definition("score_saved_model")})
        LEFT JOIN (SELECT DISTINCT * FROM week_forecasts) USING (demand_date, sku_id, warehouse)
        WHERE sku_id = 'B' AND warehouse = 'South'
    """
    view_df = forecast_series_view(spark, awkward_dir, "B", "South")
    actual_df = view_df.select("demand_date", "predicted", "error", "multi_pred")
    assert_same_rows(actual_df, run_sql(expected_sql, awkward_dir))
