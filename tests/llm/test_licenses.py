import random
import re

import pytest

from demandloom.llm import jobs
from demandloom.llm.license_templates import Template
from demandloom.llm.licenses import MAX_TEMPLATE_WORDS, scan_licenses
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    sorted_tuples,
    make_edge_case_documents,
    read_sample_documents,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def reference_license_matches(doc_id, text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    labels_by_pos = {
        pos: label
        for phrase, label in PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    }
    pos_range = min(labels_by_pos, default=None), max(labels_by_pos, default=None)
    return (
        doc_id,
        len(words),
        len(labels_by_pos),
        *pos_range,
        ",".join(sorted(set(labels_by_pos.values()))),
    )


def test_merges_adjacent_diagonals_and_verifies_spans(spark):
    words = [f"w{i}" for i in range(20)]
    variants = [
        words,
        words[:8] + ["extra", "words"] + words[8:],
        words[:8] + words[9:],
        words[:8] + ["other"] + words[9:],
        words + words,
        words[:10],
        words[10:] + words[:10],
        words[:10] + ["far"] * 30 + words[10:],
    ]
    rows = [
        make_document(i, " ".join(["Head:", *tokens, "tail"]))
        for i, tokens in enumerate(variants)
    ]
    scanned = scan_licenses(
        create_documents_df(spark, rows), [Template("terms", " ".join(words))]
    )
    actual = [
        [(match.first_word, match.last_word, match.score) for match in row.matches]
        for row in scanned.orderBy("doc_id").collect()
    ]
    assert actual[:4] == [
        [(1, 20, 1.0)],
        [(1, 22, 0.9)],
        [(1, 19, 0.95)],
        [(1, 20, 0.95)],
    ]
    assert actual[4:] == [[(1, 20, 1.0), (21, 40, 1.0)], [], [], []]


def test_job_finds_all_phrases_and_labels_reworded_notices(spark, sample_dir, tmp_path):
    rng = random.Random(4)
    fragments = [
        "CC-BY",
        "cc",
        "by",
        "All\nrights",
        "RESERVED.",
        "general_public",
        "license",
        "byé",
    ]
    reworded_notice = (
        "Permission is hereby granted, free of any charge, to any person obtaining a copy of this "
        "library and associated documentation files (the Software), to deal in the Software "
        "without restriction. See CC BY-NC."
    )
    rows = [
        make_document(300 + n, " ".join(rng.choices(fragments, k=n))) for n in range(40)
    ]
    rows += [
        make_document(400, reworded_notice),
        make_document(401, "cc by licensed under the " * 2000),
    ]
    rows += make_edge_case_documents() + read_sample_documents(sample_dir)
    documents = create_documents_df(
        spark, rows, clashing=["words", "hash", "score", "template"]
    )
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    actual = jobs.license_findings(spark, str(tmp_path)).collect()

    expected = [reference_license_matches(row["doc_id"], row["text"]) for row in rows]
    assert sorted_tuples(row[:6] for row in actual) == sorted_tuples(expected)
    findings_by_id = {row.doc_id: (row.labels, row.score) for row in actual}
    assert findings_by_id[400] == ("cc-by,cc-by-nc,mit", 1.0)
    assert findings_by_id[900] == findings_by_id[909] == ("", 0.0)


def test_matching_words_outside_matched_trigrams_do_not_count_as_edits(spark):
    # This reworded notice is synthetic test data.
    text = (
        "Redistribution and usage in source and binary forms, with or without modification, are "
        "permitted provided that the following terms are met"
    )
    scanned = scan_licenses(
        create_documents_df(spark, [make_document(1, text)] * 2)
    ).collect()
    assert [list(map(tuple, row.matches)) for row in scanned] == [
        [(0, 20, 7, "bsd", 19 / 21)]
    ] * 2


def test_reworded_notice_matches_once_with_best_span_score(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(31)]

    def make_random_variant():
        tokens = list(words)
        for _ in range(rng.randint(1, 8)):
            pos = rng.randrange(len(tokens))
            tokens[pos : pos + rng.randint(0, 1)] = ["other"] * rng.randint(0, 2)
        return ["head"] * rng.randint(0, 3) + tokens + ["tail"] * rng.randint(0, 3)

    def compute_expected_scores(tokens):
        distances = [0] * (len(tokens) + 1)
        for i, word in enumerate(words, 1):
            prev_row, distances = distances, [i]
            for j, token in enumerate(tokens):
                distances.append(
                    min(
                        prev_row[j] + (token != word),
                        prev_row[j + 1] + 1,
                        distances[j] + 1,
                    )
                )
        score = (len(words) - min(distances)) / len(words)
        return [score] if score > 0.8 else []

    variants = [make_random_variant() for _ in range(300)] + [
        words[:15] + ["other"] * 6 + words[15:]
    ]
    rows = [make_document(i, " ".join(tokens)) for i, tokens in enumerate(variants)]
    scanned = scan_licenses(
        create_documents_df(spark, rows), [Template("terms", " ".join(words))]
    )
    actual = dict(scanned.select("doc_id", "matches.score").collect())
    assert actual == dict(enumerate(map(compute_expected_scores, variants)))


def test_duplicate_rows_get_identical_findings(spark):
    rows = [make_document(1, "CC BY-SA")] * 10_001 + [make_document(None, None)] * 2
    scanned = scan_licenses(create_documents_df(spark, rows))
    counts = scanned.groupBy("doc_id", "matches.label").count().collect()
    assert sorted_tuples(counts) == [(1, ["cc-by", "cc-by-sa"], 10_001), (None, [], 2)]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("n_words", [0, MAX_TEMPLATE_WORDS + 1])
def test_rejects_templates_that_are_empty_or_too_large_to_broadcast(spark, n_words):
    with pytest.raises(ValueError, match="words each"):
        scan_licenses(
            create_documents_df(spark, []), [Template("terms", "word " * n_words)]
        )
