import hashlib
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandloom.llm import jobs
from demandloom.llm.substring_dedup import remove_repeated_substrings
from demandloom.llm.suffix_arrays import Shard, build_lcp_array, build_suffix_array
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    sorted_tuples,
    make_edge_case_documents,
    generate_text,
    read_sample_documents,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, bytes(11)])
).map(b"".join)


def reference_substring_dedup(rows, width):
    texts = [(row["text"] or "").encode() for row in rows]
    window_counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if window_counts[text[i : i + width]] > 1:
                removal_mask[i : i + width] = b"x" * width
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        yield row["doc_id"], len(text), spans, bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        )


def make_corpus_with_duplicates():
    passage = generate_text(1, 90, "de")
    line = generate_text(2, 90).replace("\n", " ")
    texts = [
        *(
            generate_text(10 + n, 20 + n) + passage[n:] + generate_text(40 + n, 30)
            for n in range(20)
        ),
        f"1{line[:200]}2",
        f"3{line[:200]}4",
        f"5{line[200:399]}6",
        f"7{line[200:399]}8",
        f"{generate_text(3, 60)} {generate_text(4, 20)} {generate_text(3, 60)}",
        "z" * 201,
        "y" * 200,
        "0123456" * 6000,
        generate_text(5, 60),
        generate_text(5, 60)[:150],
        generate_text(5, 60)[150:300],
    ]
    return [
        make_document(n, text) for n, text in enumerate(texts)
    ] + make_edge_case_documents()


@given(REPETITIVE_BYTES, st.integers(1, 40))
@settings(deadline=None)
def test_suffix_and_lcp_arrays_match_naive_sort(text, limit):
    suffix_order = sorted(range(len(text)), key=lambda start: text[start:])
    prefixes = [b"", *(text[start : start + limit] for start in suffix_order)]
    assert build_suffix_array(text).tolist() == suffix_order
    assert build_lcp_array(text, build_suffix_array(text), limit).tolist() == [
        len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


def test_merge_marks_both_shards_and_never_matches_across_excerpt_boundaries():
    first = Shard(pa.array([b"..abcd", b"efgh"]), np.ones(2), width=3)
    second = Shard(pa.array([b"abcdef"]), np.ones(1), width=3)
    assert not len(first.repeated_spans()[0])
    second.merge(first, np.array([0]))
    assert list(zip(*first.repeated_spans())) == [(0, 2, 6)]
    assert list(zip(*second.repeated_spans())) == [(0, 0, 4)]


@pytest.mark.parametrize(
    "options",
    [
        {"min_bytes": 200},
        {"min_bytes": 200, "shard_bytes": 700},
        {"min_bytes": 200, "shard_bytes": 20_000, "max_route_excerpts": 5},
        {"min_bytes": 21},
    ],
)
def test_removes_exactly_the_duplicate_bytes_regardless_of_sharding(spark, options):
    documents_df = create_documents_df(
        spark, make_corpus_with_duplicates(), clashing=["kept", "route", "spans"]
    )
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in remove_repeated_substrings(documents_df, **options).collect()
    ]
    assert sorted_tuples(actual) == sorted_tuples(
        reference_substring_dedup(make_corpus_with_duplicates(), options["min_bytes"])
    )


def test_finds_all_duplicates_when_copies_and_boilerplate_skew_routing_keys(spark):
    # The boilerplate is longer than the first two anchors but too short to be a duplicate itself.
    boilerplate = generate_text(1, 90)[:185]
    duplicate_text = generate_text(2, 120)
    texts = [
        generate_text(100 + n, 40)
        + boilerplate
        + generate_text(200 + n // 2, 3 + n % 40)
        for n in range(60)
    ]
    texts += [duplicate_text] * 40 + [
        duplicate_text[: 11 * n] + "#" + duplicate_text[11 * n :] for n in range(40)
    ]
    rows = [make_document(n, text) for n, text in enumerate(texts)]
    result = remove_repeated_substrings(
        create_documents_df(spark, rows), max_route_excerpts=8
    )
    actual = [
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept))
        for row in result.collect()
    ]
    assert sorted_tuples(actual) == sorted_tuples(reference_substring_dedup(rows, 200))


def test_job_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_substring_dedup(
            read_sample_documents(sample_dir), 200
        )
    ]
    assert (
        sorted(map(tuple, jobs.repeated_substrings(spark, sample_dir).collect()))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).collect() == []
