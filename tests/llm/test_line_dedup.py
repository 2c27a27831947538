import random

import pytest

import corpus_pipeline
from demandloom.llm import jobs
from demandloom.llm.line_dedup import remove_repeated_lines, winnow_lines
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    sorted_tuples,
    make_edge_case_documents,
    generate_text,
    read_sample_documents,
)


def reference_line_dedup(rows, min_lines, min_words=50):
    """Deduplicate lines by brute force, tracking every line window seen in doc_id order."""
    seen, results = set(), {}
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0)
    ):
        key = row["doc_id"], row["text"]
        if key not in results:
            lines = (row["text"] or "").split("\n")
            stripped = [line.strip(" \t\v\f\r") for line in lines]
            non_blank = [
                (line_no, line) for line_no, line in enumerate(stripped) if line
            ]
            removed = set()
            for size in range(1, min_lines + 1):
                for start in range(len(non_blank) - size + 1):
                    line_nos, window = zip(*non_blank[start : start + size])
                    n_words = len(" ".join(window).encode().split())
                    if window in seen and (size == min_lines or n_words >= min_words):
                        removed.update(line_nos)
                    seen.add(window)
            for (prev_no, _), (next_no, _) in zip(non_blank, non_blank[1:]):
                if {prev_no, next_no} <= removed:
                    removed.update(range(prev_no, next_no))
            deduplicated = "\n".join(
                line for n, line in enumerate(lines) if n not in removed
            )
            results[key] = row["text"] and deduplicated, len(removed)
        yield row["doc_id"], *results[key]


def test_extends_run_in_both_directions_and_keeps_first_occurrence(spark):
    rows = [
        make_document(2, "new\na\nb\n\nc\n d \ne\nend\nx\ny"),
        make_document(1, "a\nb\nc\nd\ne\nx\ny"),
        make_document(3, "c\nd\ne"),
    ]
    result = (
        remove_repeated_lines(create_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [rows[1]["text"], "new\nend\nx\ny", ""]
    assert [list(map(tuple, row.removed_runs)) for row in result] == [
        [],
        [(1, 6)],
        [(0, 2)],
    ]


@pytest.mark.parametrize("length", [1, 3, 5])
def test_removes_duplicate_runs_with_low_cardinality_lines_and_edge_cases(
    spark, length
):
    rng = random.Random(length)
    choices = ["a", "b", "c", "d", " a\r", ""]
    rows = [make_document(n, "\n".join(rng.choices(choices, k=n))) for n in range(30)]
    rows += [
        make_document(50, "same\n" * 3000),
        make_document(None, generate_text(903, 60)),
        *make_edge_case_documents(),
    ]
    result = remove_repeated_lines(
        create_documents_df(spark, rows, ["runs", "removed_runs"]), length
    )

    actual = (
        result.filter("runs = 'extra'")
        .select("doc_id", "text", "n_removed_lines")
        .collect()
    )
    assert sorted_tuples(actual) == sorted_tuples(reference_line_dedup(rows, length))


def test_removes_long_duplicate_passage_spanning_one_or_two_lines(spark):
    long, short, first_half, second_half = (
        generate_text(n, n).replace("\n", " ") for n in (50, 49, 24, 26)
    )
    rows = [
        make_document(
            1, "\n".join(["title", long, "a", short, "b", first_half, second_half])
        ),
        make_document(
            2, "\n".join(["title", long, "c", short, "d", first_half, second_half])
        ),
    ]
    result = (
        remove_repeated_lines(create_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [rows[0]["text"], f"c\n{short}\nd"]


def test_merging_variable_length_windows_matches_brute_force(spark):
    rng = random.Random(7)
    choices = [" ".join(letter * size) for letter in "abc" for size in (1, 2, 3, 6)] + [
        ""
    ]
    rows = [make_document(n, "\n".join(rng.choices(choices, k=n))) for n in range(50)]
    result = remove_repeated_lines(
        create_documents_df(spark, rows), min_lines=4, min_words=6
    )
    actual = result.select("doc_id", "text", "n_removed_lines").collect()
    assert sorted_tuples(actual) == sorted_tuples(reference_line_dedup(rows, 4, 6))


def test_winnowing_covers_every_window_at_expected_density(spark):
    selected = winnow_lines(
        create_documents_df(spark, [make_document(1, generate_text(1, 12 * 600))]),
        window=5,
    ).collect()
    positions = sorted([0, *(row.position for row in selected), 601])
    assert max(after - before for before, after in zip(positions, positions[1:])) <= 5
    assert len(selected) == pytest.approx(600 * 2 / 6, rel=0.15)


def test_job_matches_brute_force(spark, sample_dir):
    actual = jobs.deduplicated_lines(spark, sample_dir).drop("n_removed_runs").collect()
    assert sorted_tuples(actual) == sorted_tuples(
        reference_line_dedup(read_sample_documents(sample_dir), 1)
    )


def test_job_and_pipeline_stage_remove_short_and_rare_duplicates(spark, tmp_path):
    # The footer and the other lines are synthetic test data.
    rows = [make_document(n, f"story {n}\nShare this page") for n in range(30)]
    rows += [
        make_document(n, f"Home\nContact\nstory {n}\nSeen twice") for n in (30, 31)
    ]
    rows += [make_document(32, "refrain\nstory 32\nrefrain")]
    expected = {n: f"story {n}" for n in range(32)}
    expected |= {0: rows[0]["text"], 30: rows[30]["text"], 32: "refrain\nstory 32"}
    documents_df = create_documents_df(spark, rows)
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")

    job_df = jobs.deduplicated_lines(spark, str(tmp_path))
    stage_df = corpus_pipeline.drop_repeated_lines(spark, documents_df, str(tmp_path))
    for result in (job_df, stage_df):
        assert dict(result.select("doc_id", "text").collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
