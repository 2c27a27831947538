import os
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from demandloom.arrow_batches import create_small_dataframe
from demandloom.llm import jobs
from demandloom.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_pieces,
)
from demandloom.llm.tokens import tokenize_into_pieces
from tests.llm.corpus import (
    create_documents_df,
    sorted_tuples,
    make_edge_case_documents,
    read_sample_documents,
)


def tokenizer_path(name=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_chunks(rows, tokenizer_file, chunk_size):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for row in rows:
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), chunk_size)):
            chunk = ids[start : start + chunk_size]
            yield row["doc_id"], chunk_index, start, len(chunk), np.array(
                chunk, "<u4"
            ).tobytes()


def count_valid_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def optimal_bin_count(lengths, capacity):
    @cache
    def min_bins(item, free_space):
        if item == len(lengths):
            return len(free_space)
        next_states = [
            (*free_space[:i], free - lengths[item], *free_space[i + 1 :])
            for i, free in enumerate((*free_space, capacity))
        ]
        return min(
            min_bins(item + 1, tuple(sorted(state)))
            for state in next_states
            if min(state) >= 0
        )

    return min_bins(0, ())


@given(st.lists(st.integers(1, 30), min_size=1, max_size=9), st.integers(30, 33))
@settings(deadline=None)
def test_optimum_is_between_lower_bound_and_best_fit_bin_count(lengths, capacity):
    bins = best_fit_decreasing(np.array(lengths), capacity)
    assert np.bincount(bins, lengths).max() <= capacity
    optimum = optimal_bin_count(lengths, capacity)
    assert (
        bin_count_lower_bound(np.array(lengths), capacity) <= optimum <= max(bins) + 1
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert bin_count_lower_bound(np.array([51] * 10), 100) == 10
    assert bin_count_lower_bound(np.array([34] * 10), 100) == 5
    assert bin_count_lower_bound(np.array([80] * 4 + [25] * 8), 100) == 6


def test_assigns_item_to_best_fit_bin_instead_of_first_fit():
    assert best_fit_decreasing(np.array([12, 9, 9, 2]), 20).tolist() == [0, 1, 1, 1]


def test_cross_partition_exchanges_reduce_sequence_count(spark):
    rng = random.Random(1)
    lengths = [rng.randint(10, 70) for _ in range(600)]
    pieces_df = create_small_dataframe(
        spark, enumerate(lengths), "item int, length int"
    )
    pieces_df = pieces_df.withColumn("offset", F.lit("extra"))
    without_exchanges = pack_pieces(
        pieces_df, 100, partition_pieces=40, max_exchanges=0
    ).collect()
    with_exchanges = pack_pieces(pieces_df, 100, partition_pieces=40).collect()

    assert sorted((row.item, row.length) for row in with_exchanges) == list(
        enumerate(lengths)
    )
    assert count_valid_sequences(with_exchanges, 100) < count_valid_sequences(
        without_exchanges, 100
    )
    assert {row.gap > 0 for row in without_exchanges} == {True, False}


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_assembled_sequences_preserve_all_token_ids_of_edge_case_documents(spark, name):
    documents_df = create_documents_df(
        spark, make_edge_case_documents(), clashing=["ids", "length"]
    )
    packed_df = pack_pieces(
        tokenize_into_pieces(documents_df, tokenizer_path(name), 128), 128
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    packed_rows = packed_df.collect()

    assert count_valid_sequences(packed_rows, 128) == len(sequences)
    actual = [
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in packed_rows
    ]
    expected = expected_chunks(make_edge_case_documents(), tokenizer_path(name), 128)
    assert sorted_tuples(actual) == sorted_tuples(expected)


def test_job_achieves_minimum_sequence_count(spark, sample_dir):
    packed_rows = jobs.packed_sequences(spark, sample_dir).collect()
    expected = expected_chunks(
        read_sample_documents(sample_dir), tokenizer_path(), 4096
    )

    assert sorted(row[:5] for row in packed_rows) == [
        (*row[:4], zlib.crc32(row[4])) for row in expected
    ]
    assert count_valid_sequences(packed_rows, 4096) == -(
        -sum(row.length for row in packed_rows) // 4096
    )


def test_empty_input_returns_no_rows(spark):
    assert jobs.build_sequence_layout(create_documents_df(spark, [])).collect() == []


def test_raises_when_piece_exceeds_capacity(spark):
    with pytest.raises(Exception, match="between 1 and 10 tokens"):
        pack_pieces(create_small_dataframe(spark, [(11,)], "length int"), 10)
