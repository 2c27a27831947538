"""Training of a toxicity model's insult lexicon and logistic coefficients on labelled documents.

Spark counts the toxic and clean examples that contain each word and stem. Terms associated with
toxic examples are then selected greedily by marginal coverage gain, which excludes words that only
co-occur with an insult, as in near-duplicates of one toxic text. If a selected stem also matches
harmless words, its abusive word forms are weighted separately.
"""

import math
import operator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandloom.arrow_batches import list_column_to_numpy, create_small_dataframe
from demandloom.llm.clause_grammar import INSULT
from demandloom.llm.documents import text_column
from demandloom.llm.toxicity import (
    SEED_WORDS,
    STEM_WILDCARD,
    ToxicityModel,
    score_clauses,
    logistic_features,
)
from demandloom.operators.joins import broadcast_if_small
from demandloom.scratch import checkpoint_to_shared_storage

STEM_LENGTHS = range(4, 9)

# Minimum number of toxic examples containing a candidate term, and minimum toxic fraction.
MIN_SUPPORT = 2
MIN_PRECISION = 0.4

# A toxic example is covered once it has this many occurrences of selected terms. A term is selected
# only if the coverage it adds exceeds its occurrences in clean examples by at least `MIN_GAIN`.
REQUIRED_OCCURRENCES = 3
MIN_GAIN = 6

_PRIOR_STRENGTH = 0.5
_NEWTON_TOLERANCE = 1e-8


class _TermUsage(NamedTuple):
    """Indices of the examples that contain a term, and its occurrence count in each."""

    examples: np.ndarray
    times: np.ndarray


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    page_terms: int = 2_000,
) -> ToxicityModel:
    """Fit a model to the documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    At most `max_examples` labelled documents are sampled by a hash of their id. All of their terms
    are considered; they are collected in pages of `page_terms`, which doesn't affect the model.
    Identical texts are deduplicated. Null labels and ids are skipped, and conflicting labels
    resolve to toxic. Returns the default model unless both classes are present.
    """
    if page_terms < 1:
        raise ValueError("page_terms must be at least 1")
    examples = checkpoint_to_shared_storage(
        _sample_examples(documents, labels, max_examples)
    )
    label_table = examples.select("example", "toxic").toArrow().sort_by("example")
    example_ids = label_table["example"].to_numpy()
    is_toxic = label_table["toxic"].to_numpy() == 1
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel()

    term_counts = checkpoint_to_shared_storage(
        _count_candidate_terms(examples, float(is_toxic.mean()))
    )
    selected_terms = _select_terms(term_counts, example_ids, is_toxic, page_terms)
    usages = _collect_term_usages(
        term_counts.filter(_overlaps_any(selected_terms)), example_ids
    )
    insult_weights = {}
    for term in selected_terms:
        insult_weights |= _compute_term_weights(term, usages, is_toxic)

    scored = examples.withColumn("found", score_clauses(insult_weights))
    feature_cols = logistic_features(F.col("found.evidence"), F.octet_length("text"))
    feature_table = (
        scored.select("example", F.array(feature_cols).alias("inputs"))
        .toArrow()
        .sort_by("example")
    )
    feature_matrix = np.stack(
        list_column_to_numpy(feature_table["inputs"].combine_chunks())
    )
    return ToxicityModel(
        insult_weights,
        _fit_logistic_regression(
            feature_matrix, is_toxic, ToxicityModel().coefficients
        ),
    )


def _sample_examples(documents: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    label = F.col("toxic").cast("int")
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy(doc_id)
        .agg(F.max(label).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
    )
    return (
        documents.select(doc_id, text_column().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("example", F.xxhash64("text"))
    )


def _word_and_stems(word: Column) -> Column:
    """Return an array of the word and its stems, with null for stems longer than the word."""
    stems = [
        F.when(
            F.length(word) >= length,
            F.concat(F.left(word, F.lit(length)), F.lit(STEM_WILDCARD)),
        )
        for length in STEM_LENGTHS
    ]
    return F.array(word, *stems)


def _count_candidate_terms(examples: DataFrame, toxic_rate: float) -> DataFrame:
    """Count occurrences (`times`) per `example` of each `term` associated with toxic examples."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)
    distinct_terms = F.array_distinct(
        F.flatten(F.transform(F.array_distinct(words), _word_and_stems))
    )
    n_toxic, n_all = F.col("n_toxic"), F.col("n_all")
    excess_toxic = n_toxic - toxic_rate * n_all
    candidate_terms = (
        examples.select("toxic", F.explode(distinct_terms).alias("term"))
        .filter(F.col("term").isNotNull())
        .groupBy("term")
        .agg(F.sum("toxic").alias("n_toxic"), F.count("*").alias("n_all"))
        .filter(
            (n_toxic >= MIN_SUPPORT)
            & (n_toxic >= MIN_PRECISION * n_all)
            & (excess_toxic > 0)
        )
        .select("term")
    )
    return (
        examples.select("example", F.explode(words).alias("word"))
        .select("example", F.explode(_word_and_stems(F.col("word"))).alias("term"))
        .join(
            broadcast_if_small(checkpoint_to_shared_storage(candidate_terms)),
            "term",
            "left_semi",
        )
        .groupBy("example", "term")
        .agg(F.count("*").alias("times"))
    )


def _collect_term_usages(
    term_counts: DataFrame, example_ids: np.ndarray
) -> dict[str, _TermUsage]:
    """Collect `term_counts` by term, mapping examples to indices in the sorted `example_ids`."""
    usage_table = (
        term_counts.groupBy("term")
        .agg(F.collect_list(F.struct("example", "times")).alias("uses"))
        .select("term", "uses.example", "uses.times")
        .toArrow()
        .sort_by("term")
    )
    ids_by_term, counts_by_term = (
        list_column_to_numpy(usage_table[name].combine_chunks())
        for name in ("example", "times")
    )
    return {
        term: _TermUsage(np.searchsorted(example_ids, ids), counts)
        for term, ids, counts in zip(
            usage_table["term"].to_pylist(), ids_by_term, counts_by_term
        )
    }


def _select_terms(
    term_counts: DataFrame,
    example_ids: np.ndarray,
    is_toxic: np.ndarray,
    page_terms: int,
) -> list[str]:
    """Select terms by greedy set cover of the toxic examples, starting with candidate seed insults."""
    missing_counts = np.where(is_toxic, REQUIRED_OCCURRENCES, 0)
    selected_terms = []

    def marginal_gain(term: str) -> int:
        indices, counts = page[term]
        added_coverage = np.minimum(counts, missing_counts[indices]).sum()
        clean_penalty = np.minimum(
            counts[~is_toxic[indices]], REQUIRED_OCCURRENCES
        ).sum()
        return int(added_coverage - clean_penalty)

    def sort_key(term: str) -> tuple[int, int, str]:
        return -marginal_gain(term), -len(term), term

    def select_term(term: str) -> None:
        indices, counts = page.pop(term)
        missing_counts[indices] = np.maximum(missing_counts[indices] - counts, 0)
        selected_terms.append(term)

    seed_terms = SEED_WORDS[INSULT].split()
    page = _collect_term_usages(
        term_counts.filter(F.col("term").isin(seed_terms)), example_ids
    )
    for term in seed_terms:
        if term in page:
            select_term(term)

    has_more = True
    while has_more:
        coverage_rows = zip(
            example_ids.tolist(), is_toxic.tolist(), missing_counts.tolist()
        )
        coverage = create_small_dataframe(
            term_counts.sparkSession,
            coverage_rows,
            "example long, toxic boolean, missing long",
        )
        page = _collect_term_usages(
            _filter_top_gain_terms(
                term_counts.filter(~_overlaps_any(selected_terms)), coverage, page_terms
            ),
            example_ids,
        )
        has_more = len(page) == page_terms
        # Gains never increase, so no term outside this page can outrank the cutoff. A term that
        # falls below the cutoff is deferred to a later page, to be compared with those terms.
        cutoff = max(map(sort_key, page), default=None)
        while page := {
            term: page[term]
            for term in page
            if (
                sort_key(term) <= cutoff
                if has_more
                else marginal_gain(term) >= MIN_GAIN
            )
        }:
            best_term = min(page, key=sort_key)
            # Skip overlapping terms to avoid counting a word again under each of its stems.
            if any(_terms_overlap(best_term, term) for term in selected_terms):
                del page[best_term]
            else:
                select_term(best_term)
    return selected_terms


def _filter_top_gain_terms(
    term_counts: DataFrame, coverage: DataFrame, n_terms: int
) -> DataFrame:
    """Keep the rows of the `n_terms` highest-gain terms, given each example's `missing` count."""
    added_coverage = F.least("times", "missing")
    clean_penalty = F.least("times", F.lit(REQUIRED_OCCURRENCES))
    top_terms = (
        term_counts.join(F.broadcast(coverage), "example")
        .groupBy("term")
        .agg(
            F.sum(
                F.when(F.col("toxic"), added_coverage).otherwise(-clean_penalty)
            ).alias("gain")
        )
        .filter(F.col("gain") >= MIN_GAIN)
        .orderBy(F.desc("gain"), F.length("term").desc(), "term")
        .limit(n_terms)
    )
    return term_counts.join(F.broadcast(top_terms), "term", "left_semi")


def _compute_term_weights(
    term: str, usages: dict[str, _TermUsage], is_toxic: np.ndarray
) -> dict[str, float]:
    """Weight a term by -log P(clean | term), with a weight per word form for an ambiguous stem."""

    def surprisal(indices: np.ndarray) -> float:
        return -math.log((np.sum(~is_toxic[indices]) + 1) / (len(indices) + 2))

    indices, counts = usages[term]
    if is_toxic[indices].all() or not term.endswith(STEM_WILDCARD):
        return {term: surprisal(indices)}
    word_forms = [
        word
        for word in usages
        if not word.endswith(STEM_WILDCARD) and _terms_overlap(term, word)
    ]
    residual_counts = np.bincount(indices, counts, len(is_toxic))
    for word in word_forms:
        residual_counts[usages[word].examples] -= usages[word].times
    weights = {word: surprisal(usages[word].examples) for word in word_forms}
    return weights | {term: surprisal(np.flatnonzero(residual_counts))}


def _terms_overlap(first: str, second: str) -> bool:
    """Return whether either term is a wildcard stem that matches the other."""
    return any(
        stem.endswith(STEM_WILDCARD)
        and other.startswith(stem.removesuffix(STEM_WILDCARD))
        for stem, other in ((first, second), (second, first))
    )


def _overlaps_any(terms: list[str]) -> Column:
    """Build a predicate for whether some word matches both the `term` column and one of `terms`."""
    term_stems = [
        term[:length] + STEM_WILDCARD for term in terms for length in STEM_LENGTHS
    ]
    stem_cols = [
        F.concat(F.left("term", F.lit(n)), F.lit(STEM_WILDCARD)) for n in STEM_LENGTHS
    ]
    is_term_or_stem = F.col("term").isin(sorted({*terms, *term_stems}))
    return reduce(
        operator.or_, (stem.isin(terms) for stem in stem_cols), is_term_or_stem
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: tuple[float, ...]
) -> tuple[float, ...]:
    """Fit logistic regression, L2-regularised towards `prior`, by Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        penalty = _PRIOR_STRENGTH * np.sum((weights - prior) ** 2) / 2
        return np.sum(np.logaddexp(0, log_odds) - labels * log_odds) + penalty

    weights = np.array(prior)
    while True:
        probabilities = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = features.T @ (probabilities - labels) + _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        if loss(weights) - loss(weights - step) < _NEWTON_TOLERANCE:
            return tuple(weights.tolist())
        weights = weights - step
