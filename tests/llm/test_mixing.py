import pytest
from pyspark.sql import functions as F

from demandloom.arrow_batches import create_small_dataframe
from demandloom.llm import jobs
from demandloom.llm.mixing import mix_sources, explode_copies
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    sorted_tuples,
    make_edge_case_documents,
)


def assert_near_targets(mixed):
    for source in {row.source for row in mixed}:
        source_rows = [row for row in mixed if row.source == source]
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        deviation = abs(sum(row.taken for row in source_rows) - source_rows[0].target)
        assert deviation <= max(row.size for row in source_rows) / 2 + 1e-6
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 2 for row in mixed
    )


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 100, "a": 400, "é": 1000, "😀": 0, None: 1500}
    rows = [
        make_document(100 * source_index + n, "w " * (size // 10), source=source)
        for source_index, (source, size) in enumerate(sizes.items())
        for n in range(10)
    ]
    mixed = jobs.build_default_mix(create_documents_df(spark, rows)).collect()

    # The budget is 4500 words. Three sources are capped at 200, 800 and 0, and the other two
    # split the remaining 3500 with weights 1 and 2.
    expected = {"B": 200, "a": 800, "é": 3500 / 3, "😀": 0, None: 7000 / 3}
    assert {row.source: row.target for row in mixed} == pytest.approx(expected)
    assert_near_targets(mixed)


def test_sample_has_fixed_size_and_matches_inclusion_probabilities(spark):
    documents_df = create_documents_df(
        spark, [make_document(n, "one two") for n in range(4000)]
    )
    weights_df = create_small_dataframe(
        spark, [("web", 1.0)], "source string, weight double"
    )
    priority = 1 + 3 * (F.col("doc_id") % 2)
    mixed_df = mix_sources(documents_df, weights_df, total_ratio=0.5, priority=priority)
    rates = dict(mixed_df.groupBy(F.round("inclusion", 9)).avg("copies").collect())

    assert explode_copies(mixed_df).count() == 2000
    assert rates == pytest.approx({0.2: 0.2, 0.8: 0.8}, abs=0.03)


def test_edge_case_mix_is_independent_of_row_order_and_partitioning(spark):
    rows = make_edge_case_documents() + [
        make_document(n, "w " * 700 * n, source="books") for n in range(12)
    ]
    documents_df = create_documents_df(
        spark, rows, clashing=["size", "origin", "weight", "copies"]
    )
    first = jobs.build_default_mix(documents_df).collect()
    second = jobs.build_default_mix(
        documents_df.orderBy(F.desc("text")).coalesce(1)
    ).collect()

    assert len(first) == len(rows)
    assert sorted_tuples(first) == sorted_tuples(second)
    assert_near_targets(first)


def test_job_targets_sum_to_one_and_a_half_times_word_count(spark, sample_dir):
    mixed = jobs.source_mix(spark, sample_dir).collect()
    targets = {row.source: row.target for row in mixed}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in mixed))
    assert_near_targets(mixed)


def test_empty_input_returns_no_rows(spark):
    assert jobs.build_default_mix(create_documents_df(spark, [])).collect() == []
