"""Tests for query plan properties that determine whether jobs scale on a cluster."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from demandloom.operators.features import (
    build_features,
    filter_features_to_window,
    build_holdout_features,
)
from demandloom.operators.joins import broadcast_if_small, collect_bounded
from demandloom.operators.ranking import with_rank
from demandloom.operators.splits import HOLDOUT
from demandloom.plans import planning
from demandloom.scratch import get_shared_dir
from demandloom.sources.outputs import OutputFolder
from demandloom.sources.tables import read_panel
from tests.rows import day, append_to_tables, series


def get_query_plan(df, capsys, mode="formatted"):
    df.explain(mode)
    return capsys.readouterr().out


def test_features_shuffle_once_after_map_side_deduplication(spark, sample_dir, capsys):
    plan = get_query_plan(build_features(read_panel(spark, sample_dir)), capsys)
    assert plan.count("hashpartitioning(") == 1
    assert "partial_collect_set" in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_holdout_features_push_down_date_filter_and_prune_columns(
    spark, sample_dir, capsys
):
    plan = get_query_plan(
        build_holdout_features(read_panel(spark, sample_dir), needed=[]), capsys
    )
    assert "GreaterThanOrEqual(demand_date," in plan
    assert "product_name" not in plan


def test_lookback_scan_is_date_bounded_and_limited_to_series_with_gaps(
    spark, tmp_path, capsys
):
    series_with_gap = series([1] * 100, "B", age=300) + series([1] * 5, "B")
    data_dir = append_to_tables(
        tmp_path,
        inventory_days=series([1] * 500) + series_with_gap + series([1], "new"),
    )
    features_df = build_holdout_features(read_panel(spark, data_dir))

    _, lookback_filters = re.findall(
        "PushedFilters: .*", get_query_plan(features_df, capsys)
    )
    assert (
        f"GreaterThanOrEqual(demand_date,{day(327)})" in lookback_filters
        and "EqualTo(sku_id,B)" in lookback_filters
    )
    assert features_df.filter("sku_id = 'B'").count() == 5


@pytest.fixture(scope="module")
def without_auto_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    "job", ["policy_replay_kpis", "best_policy_per_series", "promo_stress_replay"]
)
def test_replay_summaries_scan_panel_once_without_exploding_daily_rows(
    without_auto_broadcast, sample_dir, capsys, job
):
    plan = get_query_plan(
        getattr(planning, job)(without_auto_broadcast, sample_dir), capsys
    )
    assert plan.count("inventory_days.parquet") == 1
    assert "Generate" not in plan[: plan.index("MapInArrow")]


def test_promo_uplift_shuffles_panel_once(without_auto_broadcast, sample_dir, capsys):
    plan = get_query_plan(
        planning.promo_uplift_what_if(without_auto_broadcast, sample_dir), capsys
    )
    shuffle_keys = re.findall(r"hashpartitioning\((\w+)#\w+, (\w+)", plan)
    assert (
        shuffle_keys.count(("sku_id", "demand_date")) == 1
        and ("sku_id", "warehouse") not in shuffle_keys
    )


@pytest.mark.parametrize("job", ["seasonal_trend_projection", "policy_parameters"])
def test_does_not_shuffle_by_warehouse_alone(
    without_auto_broadcast, sample_dir, capsys, job
):
    plan = get_query_plan(
        getattr(planning, job)(without_auto_broadcast, sample_dir), capsys
    )
    assert (
        "hashpartitioning(sku_id" in plan and "hashpartitioning(warehouse" not in plan
    )


def test_broadcast_if_small_respects_size_threshold(spark, capsys):
    df = spark.range(1000)
    assert "broadcast" in get_query_plan(broadcast_if_small(df), capsys, "extended")
    assert "broadcast" not in get_query_plan(
        broadcast_if_small(df, max_bytes=1000), capsys, "extended"
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 10 nodes"):
        collect_bounded(spark.range(11), 10, "nodes")


def test_ranks_are_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).withColumn("side", F.col("id") < 2000)
    ranked_df = with_rank(df, [F.desc("id")], within=["side"])
    assert ranked_df.filter("rank = if(side, 2000, 3000) - id").count() == 3000


def test_shared_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"


def test_feature_window_filter_prunes_month_partitions(spark, tmp_path, capsys):
    data_dir = append_to_tables(tmp_path, inventory_days=series(range(500)))
    features_df = build_features(read_panel(spark, data_dir))
    partitioned_df = OutputFolder(spark, data_dir).write(
        "features", features_df, ["year", "month"]
    )
    cross_year_end_date = date(2024, 2, 10)
    holdout_df = filter_features_to_window(partitioned_df, cross_year_end_date, HOLDOUT)

    assert re.search(
        r"PartitionFilters: \[.*year.*month", get_query_plan(holdout_df, capsys)
    )
    assert holdout_df.count() == 90
