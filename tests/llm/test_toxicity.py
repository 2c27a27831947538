"""Tests for toxicity scoring and training. All insults and threats are synthetic."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from demandloom.arrow_batches import create_small_dataframe
from demandloom.llm import clause_grammar as grammar
from demandloom.llm import jobs
from demandloom.llm.toxicity import ToxicityModel, score_toxicity
from demandloom.llm.toxicity_training import fit_toxicity_model
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    sorted_tuples,
    make_edge_case_documents,
    generate_text,
)

EXPECTED_TOXICITY = {
    "You are an idiot.": True,
    "What a MORON you are!": True,
    "I will kill you.": True,
    "Stupid, worthless scum.": True,
    "It is not late. You idiot!": True,
    "I am not angry, but you’re a loser.": True,
    "Du bist ein Trottel.": True,
    "You are not an idiot.": False,
    "I will never hurt you.": False,
    "The witness said that you are an idiot.": False,
    'The sign read "you idiot" in red.': False,
    "This will kill the process.": False,
    "Take out the trash.": False,
    "You lift a dumbbell with skill.": False,
}


def reference_weight(roles):
    """Compute the expected weight of the composed transducers, one word at a time."""
    total, negation_index = 0.0, None
    for i, role in enumerate(roles):
        before = roles[max(i - grammar.CUE_WINDOW, 0) : i]
        after = roles[i + 1 :][: grammar.CUE_WINDOW]
        negated = (
            negation_index is not None and i - negation_index <= grammar.CUE_WINDOW
        )
        if role == grammar.NEGATION:
            negation_index = None if negated else i
        if role in (grammar.INSULT, grammar.VIOLENCE):
            untargeted_weight = 1.0 if role == grammar.INSULT else 0.02
            weight = (
                grammar.TARGETED_WEIGHT
                if grammar.TARGET in before + after
                else untargeted_weight
            )
            if role == grammar.VIOLENCE and grammar.INTENT not in before:
                weight *= grammar.NO_INTENT_WEIGHT
            if grammar.REPORT in roles[:i] or roles[:i].count(grammar.QUOTE) % 2:
                weight *= grammar.REPORTED_SPEECH_WEIGHT
            total += weight * (grammar.NEGATION_WEIGHT if negated else 1.0)
    return total


def test_composed_grammar_matches_reference_weight():
    rng = random.Random(0)
    clause_grammar = grammar.ClauseGrammar()
    for length in list(range(20)) * 50:
        roles = rng.choices([*grammar.ROLES, *[grammar.OTHER] * 4], k=length)
        weight = clause_grammar.weigh((role, 2.0) for role in roles)
        assert weight == pytest.approx(2 * reference_weight(roles))


def test_classifies_by_clause_context_instead_of_keywords(spark):
    documents_df = create_documents_df(
        spark, [make_document(1, text) for text in EXPECTED_TOXICITY]
    )
    assert (
        dict(score_toxicity(documents_df).select("text", "toxic").collect())
        == EXPECTED_TOXICITY
    )


def test_edge_cases_are_non_toxic_and_long_text_is_not_truncated(spark):
    rows = [
        *make_edge_case_documents(),
        make_document(1, generate_text(1, 50_000) + ". You idiot!"),
    ]
    scored = score_toxicity(
        create_documents_df(spark, rows, ["score", "toxic", "found"])
    ).collect()

    assert len(scored) == len(rows) and all(0 < row.score < 1 for row in scored)
    assert [(row.doc_id, row.worst_clause) for row in scored if row.toxic] == [
        (1, "you idiot!")
    ]
    assert score_toxicity(create_documents_df(spark, [])).collect() == []


def test_learns_new_stem_but_not_benign_words_from_duplicated_toxic_text(spark):
    def generate_insults(seed):
        return " ".join(
            f"zork{letter}" for letter in random.Random(seed).sample("abcdefghij", 3)
        )

    rows = [
        make_document(n, generate_text(n, 80) + f" {generate_insults(n)}" * (n < 20))
        for n in range(120)
    ]
    rows += [
        make_document(-n, f"harmless bystander {n} {generate_insults(n)}")
        for n in range(1, 15)
    ]
    labels = [(row["doc_id"], int(row["doc_id"] < 20)) for row in rows] + [
        (None, 1),
        (900, None),
    ]
    model = fit_toxicity_model(
        create_documents_df(
            spark, rows + make_edge_case_documents(), clashing=["toxic", "example"]
        ),
        create_small_dataframe(spark, labels, "doc_id bigint, toxic int"),
    )
    expected = {
        "zorkx and zorky": True,
        "never zorkx": False,
        "harmless bystander": False,
    }
    scored_df = score_toxicity(
        create_documents_df(spark, [make_document(1, text) for text in expected]), model
    )

    assert list(model.insults) == ["zork*"]
    assert dict(scored_df.select("text", "toxic").collect()) == expected


def test_distinguishes_toxic_and_benign_forms_of_a_stem(spark):
    def generate_word_forms(seed, suffix):
        return " ".join(
            f"zork{letter}{suffix}"
            for letter in random.Random(seed).sample("abcdefghijklmnop", 3)
        )

    rows = [
        make_document(n, f"{generate_text(n, 80)} {generate_word_forms(n, '')}")
        for n in range(60)
    ]
    rows += [
        make_document(
            n, f"{generate_text(n, 80)} {generate_word_forms(n, 'berry') * (n < 75)}"
        )
        for n in range(60, 200)
    ]
    labels_df = create_small_dataframe(
        spark, [(n, int(n < 60)) for n in range(200)], "doc_id bigint, toxic int"
    )
    model = fit_toxicity_model(create_documents_df(spark, rows), labels_df)
    expected = {"zorka zorkb zorkc": True, "zorkaberry zorkbberry zorkcberry": False}
    scored_df = score_toxicity(
        create_documents_df(spark, [make_document(1, text) for text in expected]), model
    )
    assert dict(scored_df.select("text", "toxic").collect()) == expected


def test_near_duplicates_of_long_toxic_text_do_not_displace_other_insults(spark):
    rng = random.Random(1)
    duplicate_text = " ".join(
        "".join(rng.choices("bcfgjklmpqsvw", k=9)) for _ in range(500)
    )
    rows = [
        make_document(n, f"{duplicate_text} idiot idiot idiot {n}") for n in range(300)
    ]
    rows += [
        make_document(n, f"{generate_text(n, 40)} zorka zorkb zorkc")
        for n in range(300, 320)
    ]
    rows += [make_document(n, generate_text(n, 40)) for n in range(320, 800)]
    labels_df = create_small_dataframe(
        spark, [(n, int(n < 320)) for n in range(800)], "doc_id bigint, toxic int"
    )
    model = fit_toxicity_model(create_documents_df(spark, rows), labels_df)
    expected = {"zorka zorkb zorkc": True, duplicate_text: False}
    scored_df = score_toxicity(
        create_documents_df(spark, [make_document(1, text) for text in expected]), model
    )

    assert list(model.insults) == ["idiot", "zork*"]
    assert dict(scored_df.select("text", "toxic").collect()) == expected


def test_model_is_independent_of_page_size(spark):
    rng = random.Random(2)
    words = ["zorka", "zorkb", "blivet", "blivot", "quux", "wug"]
    rows = [
        make_document(n, " ".join([*rng.choices(words, k=4), str(n)]))
        for n in range(60)
    ]
    rows += [
        make_document(n, generate_text(n, 20) + " zorkberry" * (n < 63))
        for n in range(60, 150)
    ]
    labels_df = create_small_dataframe(
        spark, [(n, int(n < 60)) for n in range(150)], "doc_id bigint, toxic int"
    )
    documents_df = create_documents_df(spark, rows)
    paged, unpaged = (
        fit_toxicity_model(documents_df, labels_df, page_terms=n) for n in (2, 10_000)
    )
    assert (
        paged == unpaged
        and list(paged.insults) == list(unpaged.insults)
        and len(unpaged.insults) > 2
    )


def test_falls_back_to_default_model_without_both_label_classes(spark):
    labels_df = create_small_dataframe(spark, [(903, 0)], "doc_id bigint, toxic int")
    for rows in ([], make_edge_case_documents()):
        assert (
            fit_toxicity_model(create_documents_df(spark, rows), labels_df)
            == ToxicityModel()
        )


def test_job_is_accurate_on_holdout_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    data_dir = sample_dir.replace("sf0.001", "sf0.01")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    flipped_label = F.when(jobs.is_holdout(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    scores, flipped_scores = (
        jobs.toxicity_scores(spark, str(d)).collect() for d in (data_dir, tmp_path)
    )

    assert sorted_tuples(flipped_scores) == sorted_tuples(scores)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    label_by_id = dict(labels_df.select("doc_id", "toxic").collect())
    for label, min_recall in ((1, 0.7), (0, 0.98)):
        predictions = [
            row.predicted
            for row in scores
            if row.held_out and label_by_id.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0
