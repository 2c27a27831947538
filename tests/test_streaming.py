import pytest

from demandloom.cli import find_jobs
from demandloom.sources.outputs import OutputFolder
from demandloom.sources.tables import stream_table
from demandloom.sql_definitions import load_sql_definition
from demandloom.streaming.series_state import ReorderWatchlist, stream_next_day_features
from demandloom.streaming.serving import stream_score_new_days
from demandloom.streaming.totals import stream_category_demand, stream_forecast_accuracy
from tests.awkward_tables import make_edge_case_lines, make_edge_case_reports
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    day,
    create_df,
    append_to_tables,
    model_features,
    report,
    series,
    tree_nodes,
)
from tests.stops import stopped_after_writing

# Each job, and the last table that one of its batches writes.
LAST_WRITES = {
    "stream_csv_drops": "panel",
    "stream_report_upserts": "readings",
    "stream_category_demand": "counted_reports",
    "stream_forecast_accuracy": "scored_reports",
    "stream_score_new_days": "forecasts",
    "stream_next_day_features": "features",
    "stream_reorder_watchlist": "watchlist",
}


@pytest.mark.parametrize("name", LAST_WRITES)
def test_batches_redelivery_and_a_crash_leave_the_result_unchanged(
    spark, awkward_dir, tmp_path, name
):
    job = find_jobs()[name]
    data_dir = str(tmp_path)
    out_dir = tmp_path / "out"
    for table in (
        "inventory_days",
        "products",
        "week_forecasts",
        "model_features",
        "tree_nodes",
    ):
        (tmp_path / f"{table}.parquet").symlink_to(f"{awkward_dir}/{table}.parquet")

    def deliver(part):
        append_to_tables(
            tmp_path,
            stock_reports=make_edge_case_reports()[part],
            panel_lines=make_edge_case_lines()[part],
        )

    deliver(slice(2, None, 3))
    job(spark, data_dir, out_dir)
    deliver(slice(1, None, 3))
    with stopped_after_writing(f"out/{LAST_WRITES[name]}/"):
        job(spark, data_dir, out_dir)
    deliver(slice(0, None, 3))
    deliver(slice(0, 9))

    assert_same_rows(
        job(spark, data_dir, out_dir), run_sql(load_sql_definition(name), awkward_dir)
    )


def test_a_running_watchlist_adds_and_removes_a_series(spark, tmp_path):
    watchlist = ReorderWatchlist(
        OutputFolder(spark, f"{tmp_path}/out"),
        create_df(spark, "inventory_days", series([1])),
    )
    reports = stream_table(
        spark, append_to_tables(tmp_path, stock_reports=[]), "stock_reports"
    )
    query = watchlist.follow(reports, every="100 milliseconds")

    def listed_after(new_report):
        append_to_tables(tmp_path, stock_reports=[new_report])
        query.processAllAvailable()
        return [row.inventory_level for row in watchlist.read().collect()]

    try:
        assert listed_after(report(1, 0, age=1, inventory_level=50)) == [50]
        assert listed_after(report(2, 5, age=9, inventory_level=900)) == [50]
        assert listed_after(report(3, 1, age=0, inventory_level=51)) == []
    finally:
        query.stop()


def test_a_demand_corrected_to_null_withdraws_features_and_accuracy(spark, tmp_path):
    forecast = {
        "demand_date": day(3),
        "sku_id": "A",
        "warehouse": "North",
        "multi_pred": 8.0,
    }
    four_weeks = [report(age, 0, age) for age in range(28)]
    append_to_tables(tmp_path, stock_reports=four_weeks, week_forecasts=[forecast])

    def row_counts():
        jobs = (stream_next_day_features, stream_forecast_accuracy)
        return [
            job(spark, str(tmp_path), tmp_path / job.__name__).count() for job in jobs
        ]

    assert row_counts() == [1, 1]
    append_to_tables(tmp_path, stock_reports=[report(99, 1, age=3, demand_units=None)])
    assert row_counts() == [0, 0]


def test_a_correction_is_taken_back_from_the_category_that_it_was_counted_in(
    spark, tmp_path
):
    data_dir = append_to_tables(tmp_path, stock_reports=[report(1, 0)], products=[])
    stream_category_demand(spark, data_dir, tmp_path / "out")
    listed = {"sku_id": "A", "category": "Health"}
    append_to_tables(
        tmp_path, stock_reports=[report(2, 1, demand_units=4)], products=[listed]
    )

    totals = stream_category_demand(spark, data_dir, tmp_path / "out")
    assert [tuple(row) for row in totals.collect()] == [(day(0), "Health", 1, 4, 0)]


def test_a_huge_error_is_taken_back_without_a_residue(spark, tmp_path):
    week = [row | {"multi_pred": 10.000001} for row in series([10, 10])]
    mistaken = [report(1, 0, age=1), report(2, 0, demand_units=10**15)]
    data_dir = append_to_tables(tmp_path, stock_reports=mistaken, week_forecasts=week)
    stream_forecast_accuracy(spark, data_dir, tmp_path / "out")
    append_to_tables(tmp_path, stock_reports=[report(3, 1)])

    figures = stream_forecast_accuracy(spark, data_dir, tmp_path / "out").first()
    assert list(figures) == pytest.approx(["North", 2, 1e-5, 1e-6, 1e-6])


def test_a_late_day_revises_the_next_forecast_and_a_null_demand_removes_it(
    spark, tmp_path
):
    by_day_before = ("demand_lag_1d", 5.0, False, (1.0, 1), (9.0, 1))
    append_to_tables(
        tmp_path, model_features=model_features(), tree_nodes=tree_nodes(by_day_before)
    )
    data_dir = append_to_tables(tmp_path, inventory_days=series([2] * 28))

    def forecasts_after(line_id, age, demand):
        text = f"{day(age)},A,Plain,Health,North,2.5,,3,50,200,{demand},90,0,0"
        append_to_tables(
            tmp_path,
            panel_lines=[{"line_id": line_id, "file_name": "a.csv", "line_text": text}],
        )
        scored = stream_score_new_days(spark, data_dir, tmp_path / "out")
        return [(row.line_id, row.predicted) for row in sorted(scored.collect())]

    assert forecasts_after(1, age=-2, demand=4) == [(1, 1.0)]
    assert forecasts_after(2, age=-1, demand=8) == [(2, 1.0), (1, 9.0)]
    assert forecasts_after(3, age=-1, demand="") == [(3, 1.0)]


def test_a_missing_table_is_an_error_rather_than_an_empty_stream(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="stock_reports"):
        stream_table(spark, str(tmp_path), "stock_reports")
