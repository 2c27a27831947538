import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from demandloom.operators.replay import _simulate_batch_totals, simulate_policies
from demandloom.operators.series import build_series_histories
from tests.rows import day, create_df, series


def run_simulation(spark, demands, n_policies=1):
    policy_params = {"reorder_point": 6, "reorder_qty": 10, "lead_time_days": 2}
    policies = [
        {"policy_id": policy_id, "sku_id": "A", "warehouse": "North", **policy_params}
        for policy_id in range(n_policies)
    ]
    histories_df = build_series_histories(
        create_df(spark, "inventory_days", series(demands)), "demand_units"
    )
    return simulate_policies(
        create_df(spark, "reorder_policies", policies), histories_df, "demand_units"
    )


def test_simulation_matches_hand_computed_ledger(spark):
    daily_df = run_simulation(spark, [5, 4, 9, 4, 4, 4]).orderBy("demand_date")
    ledger = daily_df.select("received", "served", "lost", "stock", "ordered").collect()
    assert [tuple(row) for row in ledger] == [
        (0, 0, 0, 10, 0),
        (0, 4, 0, 6, 1),
        (0, 6, 3, 0, 0),
        (10, 4, 0, 6, 1),
        (0, 4, 0, 2, 0),
        (10, 4, 0, 8, 0),
    ]


def test_policies_for_one_series_span_multiple_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    partition_counts = (
        run_simulation(session, [1, 2], 6000)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )

    assert sum(n_rows for _, n_rows in partition_counts) == 12_000
    assert max(n_rows for _, n_rows in partition_counts) < 12_000


def test_batch_totals_do_not_materialize_full_ledger():
    dates = [day(age) for age in reversed(range(1000))]
    policy_params = {"reorder_point": 6, "reorder_qty": 10, "lead_time_days": 2}
    batch = pa.RecordBatch.from_pylist(
        [{**policy_params, "dates": dates, "units": [3] * 1000}] * 200
    )
    tracemalloc.start()
    try:
        demand, *_ = _simulate_batch_totals(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert demand.to_pylist() == [3000] * 200
    assert peak_bytes < 2 * batch.nbytes
