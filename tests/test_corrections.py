import pytest
from demandloom.operators.features import build_features
from demandloom.plans.corrections import (
    refresh_changed_features,
    rescore_after_corrections,
    get_or_create_panel_table,
    upsert_stock_reports,
)
from demandloom.sources.outputs import OutputFolder
from demandloom.sources.tables import read_panel
from demandloom.streaming.upserts import stream_report_upserts
from tests.comparison import assert_same_rows
from tests.rows import day, append_to_tables, report, series

INVALID_REPORTS = [(605, "missing demand_date"), (606, "missing sku_id")]


def test_inserted_row_inherits_attributes_from_previous_or_first_row(spark, tmp_path):
    panel = series([1], age=10, unit_cost=1.0) + series([1], age=5, unit_cost=None)
    reports = [report(age, 0, age) for age in (20, 7, 5, 0)] + [
        report(30, 0, -1, "new")
    ]
    data_dir = append_to_tables(tmp_path, inventory_days=panel, stock_reports=reports)
    upsert_stock_reports(spark, data_dir, tmp_path)

    merged_df = get_or_create_panel_table(
        read_panel(spark, data_dir), OutputFolder(spark, data_dir)
    ).read()
    attributes = (
        merged_df.orderBy("demand_date").select("unit_cost", "category").collect()
    )
    assert attributes == [*[(1.0, "Health")] * 3, *[(None, "Health")] * 2, (None, None)]


def test_refresh_rewrites_only_affected_rows_and_is_idempotent(spark, tmp_path):
    data_dir = append_to_tables(
        tmp_path / "in",
        inventory_days=series(range(200)) + series([10] * 200, "confirmed"),
        stock_reports=[
            report(1, 0, age=100, demand_units=0),
            report(2, 0, sku_id="confirmed"),
        ],
    )
    first_run_df = refresh_changed_features(spark, data_dir, tmp_path)
    files_after_first_run = set(tmp_path.rglob("*"))
    second_run_df = refresh_changed_features(spark, data_dir, tmp_path)
    assert set(tmp_path.rglob("*")) == files_after_first_run

    rewritten_rows = spark.read.parquet(f"{tmp_path}/features/*-change").collect()
    assert sorted(row.demand_date for row in rewritten_rows) == [
        day(age) for age in range(100, 71, -1)
    ]
    assert_same_rows(second_run_df, first_run_df)
