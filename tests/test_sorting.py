"""Tests for code paths that use series histories or small tables to avoid sorts and shuffles."""

from pyspark.sql import functions as F
from demandloom.operators.features import build_features
from demandloom.operators.joins import semi_join_keys, anti_join_keys
from demandloom.sources.outputs import OutputFolder
from tests.comparison import assert_same_rows
from tests.rows import create_df, series


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_build_features_does_not_sort_daily_rows(spark, capsys):
    features_df = build_features(create_df(spark, "inventory_days", series(range(30))))
    assert "Sort " not in get_query_plan(features_df, capsys)
    assert sorted(
        features_df.select("demand_lag_28d", "demand_roll_mean_7d").collect()
    ) == [
        (0, 24.0),
        (1, 25.0),
    ]


def test_partitioned_write_preserves_rows_and_session_config(spark, tmp_path):
    df = spark.range(0, 700, 1, 1).withColumn("part", F.col("id") % 70)
    original_conf = spark.conf.getAll
    assert_same_rows(OutputFolder(spark, str(tmp_path)).write("rows", df, ["part"]), df)
    assert spark.conf.getAll == original_conf


def test_semi_and_anti_joins_are_exact_despite_prefilter_collisions(spark, monkeypatch):
    monkeypatch.setattr("demandloom.operators.joins._SCREEN_WORDS", 32)
    df = spark.range(3000)
    keys_df = spark.range(0, 3000, 3)
    assert_same_rows(semi_join_keys(df, keys_df), keys_df)
    assert_same_rows(anti_join_keys(df, keys_df), df.filter("id % 3 > 0"))
