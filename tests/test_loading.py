import csv

import pytest
from demandloom.operators.csv_lines import classify_lines
from tests.awkward_tables import CSV_LINES, make_edge_case_lines
from tests.rows import create_df


def test_classify_lines_assigns_status_or_rejection_reason(spark):
    classified_df = classify_lines(
        create_df(spark, "panel_lines", make_edge_case_lines())
    ).orderBy("line_id")
    outcomes = [
        line.reason or line.status
        for line in classified_df.select("status", "reason").collect()
    ]
    assert outcomes == [outcome for _, outcome in CSV_LINES]
