import math
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from demandloom.llm import jobs
from demandloom.llm.kneser_ney import (
    END,
    FALLBACK_DISCOUNTS,
    START,
    fit_ngram_model,
    score_documents,
)
from demandloom.llm.quality import COUNT_COLUMNS, assess_quality
from tests.llm.corpus import (
    make_document,
    create_documents_df,
    sorted_tuples,
    make_edge_case_documents,
    generate_text,
    read_sample_documents,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_counts(row):
    text = row["text"] or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    return (
        row["doc_id"],
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def extract_counts(results):
    columns = ["doc_id", *COUNT_COLUMNS, "base_failed"]
    return sorted_tuples([row[column] for column in columns] for row in results)


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.following = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            self.discounts[length] = [0, *FALLBACK_DISCOUNTS]
            for k in (k for k in (1, 2, 3) if n[k] and n[1]):
                if (
                    0
                    < (
                        estimate := k
                        - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    )
                    < k
                ):
                    self.discounts[length][k] = estimate
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        padded = START * (self.order - 1) + text.encode() + END
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        next_counts = self.following[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        if not next_counts:
            return lower_order_prob
        discounts = {
            byte: self.discounts[len(ngram)][min(count, 3)]
            for byte, count in next_counts.items()
        }
        discounted_count = next_counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            next_counts.values()
        )

    def surprisal(self, text):
        return -sum(math.log(self.probability(ngram)) for ngram in self.grams(text))


@pytest.mark.parametrize("max_array_entries", [1_000_000, 150])
def test_scores_match_reference_with_and_without_model_overflow(
    spark, max_array_entries
):
    train_texts = {
        lang: [generate_text(n, 25, lang) for n in range(4)] for lang in ("en", "de")
    } | {"fr": []}
    train_rows = [
        make_document(0, text, lang)
        for lang, texts in train_texts.items()
        for text in texts
    ]
    cases = [(train_texts[lang][0], "en") for lang in ("en", "de")]
    cases += [("", "de"), ("ß" * 51_000, "en"), ("zu 😀", "de"), ("a", "fr")]
    model = fit_ngram_model(
        create_documents_df(spark, train_rows), 3, max_array_entries
    )
    rows = [make_document(doc_id, *case) for doc_id, case in enumerate(cases)]
    scored = score_documents(
        create_documents_df(spark, rows + rows[-2:-1]), model
    ).collect()

    expected = [
        ReferenceKneserNeyModel(train_texts[lang], 3).surprisal(text)
        for text, lang in cases
    ]
    assert (model.overflow is not None) == (max_array_entries == 150)
    assert 0 < len(model.arrays.value[0]) <= max_array_entries
    assert [row.surprisal for row in scored] == pytest.approx(
        [expected[row[0]] for row in scored], rel=2e-6
    )


def test_perplexity_bands_reject_garbled_and_monotonous_text_with_edge_cases(spark):
    clean = [
        make_document(n, generate_text(n, 150, lang), lang)
        for n, lang in enumerate(["en", "de"] * 20)
    ]
    # Deliberately low-quality texts: one has markup after each word, one only the shortest words.
    short_words = [word for word in generate_text(50, 500).split() if len(word) == 2][
        :80
    ]
    rng = random.Random(0)
    marked_up = [
        word + rng.choice("#*$%&|<>") for word in generate_text(51, 600).split()
    ]
    low_quality = [
        make_document(50, " ".join(marked_up)),
        make_document(51, " ".join(short_words)),
    ]
    repetitive = make_document(52, "a b c\n \na b c\n \n#a | b <c>\nx x x x")
    rows = [*clean, *low_quality, repetitive, *make_edge_case_documents()]
    results = assess_quality(
        create_documents_df(spark, rows, ["kept", "language"])
    ).collect()

    assert extract_counts(results) == sorted_tuples(map(expected_counts, rows))
    by_id = {row.doc_id: row for row in results}
    assert all(by_id[doc_id].kept for doc_id in (*range(40), 907, 909))
    assert not any(by_id[doc_id].kept for doc_id in (50, 51, 52, 900, 901))
    assert by_id[50].log_perplexity > by_id[50].band_high and not by_id[50].base_failed
    assert by_id[51].log_perplexity < by_id[51].band_low and not by_id[51].base_failed


def test_rejects_garbled_text_despite_large_duplicate_group(spark):
    clean = [make_document(n, generate_text(n, 150)) for n in range(40)]
    duplicates = [make_document(100 + n, generate_text(100, 150)) for n in range(20)]
    # Deliberately low-quality text with markup after each word.
    rng = random.Random(0)
    garbled = " ".join(
        word + rng.choice("#*$%&|<>") for word in generate_text(51, 600).split()
    )
    rows = [*clean, *duplicates, make_document(51, garbled)]
    results = assess_quality(create_documents_df(spark, rows)).collect()
    assert [row.doc_id for row in results if not row.kept] == [51]


def test_job_agrees_with_unseen_quality_labels(spark, sample_dir):
    results = jobs.quality_verdicts(spark, sample_dir).collect()
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pydict()
    label_by_id = dict(zip(labels["doc_id"], labels["quality"]))
    confusion_matrix = Counter(
        (label_by_id.get(row.doc_id), row.kept)
        for row in results
        if not row.base_failed
    )

    assert extract_counts(results) == sorted_tuples(
        map(expected_counts, read_sample_documents(sample_dir))
    )
    assert confusion_matrix[1, True] >= 30 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > confusion_matrix[0, True]


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(create_documents_df(spark, [])).collect() == []
