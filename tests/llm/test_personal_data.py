"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandloom.llm import jobs
from demandloom.llm.deobfuscation import build_default_cascade
from demandloom.llm.personal_data import find_personal_data, find_spans
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    read_sample_documents,
)

CASCADE = build_default_cascade()
OBFUSCATED_PII = [
    ("email", "jo [at] example [dot] com"),
    ("email", "jo(AT)mail(.)example.org"),
    ("email", "jo dot lee at example dot co dot uk"),
    ("email", "jo @ example.com"),
    ("email", "jo_at_example_dot_com"),
    ("email", "jо\u200bhn＠exаmple.com"),
    ("email", "ﬁn@example.com"),
    ("email", "jo&#64;example&period;com"),
    ("email", "jo%40example.com"),
    ("email", "j o @ e x a m p l e . c o m"),
    ("email", "jo (ät) example (Punkt) de"),
    ("email", "jo arroba example punto es"),
    ("ip", "eins neun zwei Punkt null Punkt zwei Punkt fünf"),
    ("card", "4lll 1111 11l1 111I"),
    ("phone", "+1 555 555 O1OO"),
    ("phone", "plus trois trois six trois neuf neuf huit zéro zéro zéro un"),
    ("phone", "más uno cinco cinco cinco cinco cinco cinco cero uno cero cero"),
    ("ip", "10[.]0[.]0[.]٧"),
    ("ip", "one nine two dot zero dot two dot one"),
    ("card", "four one one one 1111 1111 111 ONE"),
    ("phone", "plus one five five five, five five five-zero one zero zero"),
    ("phone", "＋１ 555–555–0100"),
]


def is_valid_card_number(digits):
    doubled = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return (
        14 <= len(digits) <= 19
        and sum(value - 9 * (value > 9) for value in doubled) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda matched, _: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda matched, _: max(map(int, matched.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", lambda _, digits: is_valid_card_number(digits)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 10 <= len(digits) <= 15),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


FRAGMENTS = [
    *"a_@.+- (é1",
    "@b.c",
    "1.2.",
    "256",
    "007",
    "0000000",
    "+1 555",
    " one ",
    "\u200b",
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, max_examples=1000)
def test_unobfuscated_spans_match_reference_patterns(text):
    actual = [span[:3] for span in find_spans(text, CASCADE) if not span.disguised]
    assert actual == reference_pii_spans(text)


def test_obfuscated_pii_spans_map_to_original_offsets(spark):
    rows = [
        make_document(n, f"Ask {text} today")
        for n, (_, text) in enumerate(OBFUSCATED_PII)
    ]
    rows.append(
        make_document(99, "😀\u200b™ ; ".join(text for _, text in OBFUSCATED_PII))
    )
    *single_rows, combined_row = (
        find_personal_data(create_documents_df(spark, rows)).orderBy("doc_id").collect()
    )

    def extract_obfuscated(row):
        return [
            (kind, row.text[start:end])
            for kind, start, end, is_obfuscated in row.spans
            if is_obfuscated
        ]

    assert (
        [pii for row in single_rows for pii in extract_obfuscated(row)]
        == extract_obfuscated(combined_row)
        == OBFUSCATED_PII
    )
    for row, (kind, _) in zip(single_rows, OBFUSCATED_PII):
        assert row.redacted == f"Ask <{kind.upper()}> today"


@pytest.mark.parametrize(
    "text",
    [
        "We met at noon. It was one of two, or three, days at home.",
        "Look at example.com for the dot product.",
        "Version 1.2.3 of 2024-01-15, or 300.1.1.1, costs 4111 1111 1111 1112.",
        "At this point it was late, and at that point it rained.",
        "Un, deux, trois: 4111 1111 1111 111 un point de vue.",
        "Привет, как дела? Всё хорошо.",
    ],
)
def test_ordinary_text_has_no_spans(text):
    assert find_spans(text, CASCADE) == []


def test_long_repetitive_input_runs_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "a",
        "7",
        "a.",
        "@a",
        "1.",
        " ",
        "+1",
        "one ",
        " at a",
        "un ",
        "a ",
        "l",
        "&#",
    ):
        find_spans(fragment * 50_000 + ".1.1.1 @", CASCADE)
    assert time.process_time() - start_time < 20


def test_edge_case_documents_are_unchanged(spark):
    documents_df = create_documents_df(
        spark, make_edge_case_documents(), clashing=["spans", "found"]
    )
    result = find_personal_data(documents_df).collect()
    assert len(result) == len(make_edge_case_documents())
    assert all(
        (row.spans, row.redacted, row.found) == ([], row.text, "extra")
        for row in result
    )
    assert find_personal_data(create_documents_df(spark, [])).collect() == []


def test_job_counts_and_lists_unobfuscated_spans(spark, sample_dir):
    expected = []
    for row in read_sample_documents(sample_dir):
        spans = reference_pii_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append((row["doc_id"], *counts, digest, serialized))
    assert (
        sorted(map(tuple, jobs.personal_data_spans(spark, sample_dir).collect()))
        == expected
    )
