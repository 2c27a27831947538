"""Tests for the corpus pipeline. The toxic sentence is synthetic test data."""

from collections import Counter

import pytest

import corpus_pipeline
from demandloom.arrow_batches import create_small_dataframe
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_document,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    single_line_text = generate_text(4, 900).replace("\n", " ")
    rows = [
        make_document(1, generate_text(1, 60)),
        make_document(2, generate_text(2, 60) + ". You are a worthless idiot."),
        make_document(3, f"{generate_text(3, 24)}\n{generate_text(1, 60)}"),
        make_document(4, single_line_text, source="books"),
        make_document(5, f"{single_line_text} again", source="books"),
        *make_edge_case_documents(),
    ]
    colliding_columns = [
        "toxic",
        "score",
        "copies",
        "size",
        "kept",
        "n_removed_lines",
        "length",
    ]
    create_documents_df(spark, rows, colliding_columns).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = create_small_dataframe(spark, [(903, 0)], "doc_id bigint, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_output_feeds_the_next_stage(spark, corpus_dir, tmp_path):
    pieces = corpus_pipeline.run(spark, corpus_dir, tmp_path).collect()
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == DOCUMENT_SCHEMA.names for df in stage_dfs)
    stage_rows = [df.collect() for df in stage_dfs]
    non_toxic, trimmed, deduplicated, mixed = (
        Counter(row.doc_id for row in rows) for rows in stage_rows
    )

    assert (
        non_toxic
        == trimmed
        == Counter([1, 3, 4, 5, *(row["doc_id"] for row in make_edge_case_documents())])
    )
    trimmed_doc = next(row for row in stage_rows[1] if row.doc_id == 3)
    assert (trimmed_doc.text, trimmed_doc.n_chars) == (
        generate_text(3, 24),
        len(generate_text(3, 24)),
    )
    assert trimmed - deduplicated == Counter([5, 901, 902, 903, None])
    assert mixed[4] == 2 and set(mixed) <= set(deduplicated)
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == mixed


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_empty_input_in_isolation(spark, corpus_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    documents = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    assert stage(spark, documents, corpus_dir).collect()
    assert stage(spark, documents.limit(0), corpus_dir).collect() == []
