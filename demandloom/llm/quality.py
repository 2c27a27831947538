"""Quality filtering based on heuristic text counts and per-language perplexity bands.

Perplexity is normalised by the number of words containing a letter or digit. Garbled text, markup
and text in the wrong language have unusually high perplexity under a language's model; templated
and repetitive text has unusually low perplexity. Each band is centred on the language's median and
scaled by its spread, so it rejects outliers rather than a fixed fraction, and very little is
dropped from a clean corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandloom.llm.batches import byte_lengths, apply_text_udf
from demandloom.llm.documents import doc_id_from_key, text_column
from demandloom.llm.kneser_ney import NgramModel, fit_ngram_model, score_documents
from demandloom.operators.joins import broadcast_if_small
from demandloom.scratch import checkpoint_to_shared_storage

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Characters that are common in markup and tables but rare in prose.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

_COUNTS_TYPE = pa.struct([(name, pa.int64()) for name in [*COUNT_COLUMNS, "n_lexical"]])
_BINS_PER_UNIT = 1000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the text counts and the width of the perplexity bands.

    With log perplexity on a logarithmic scale, a band extends `band_spreads` spreads to either side
    of the median, and by at least a factor of `min_band_factor` so that noise does not cause
    rejections in a homogeneous corpus. Each side's spread is twice the distance from the median to
    that side's quartile: duplicates and boilerplate have low perplexity and widen the lower side,
    which must not also widen the upper side and admit garbled text.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    band_spreads: float = 3.0
    min_band_factor: float = 1.25


def assess_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    model: NgramModel | None = None,
) -> DataFrame:
    """Return one row per document with its counts, `log_perplexity`, language band and `kept` flag.

    The counts cover words, code points in words, `SYMBOLS`, non-blank lines that duplicate an
    earlier line, and words in trigrams that occur more than once in the text. `base_failed` is true
    if the counts violate `rules`. `kept` also requires a log perplexity between `band_low` and
    `band_high`, inclusive. If no `model` is given, one is fitted on these documents, which
    underestimates the perplexity of n-grams that are unique to one document.

    Null or empty texts have counts of 0, and texts without words are excluded when computing bands.
    A null `lang` is treated as a separate language. Duplicate rows and rows with null ids are each
    counted and each produce an output row. Long texts are not truncated. Other columns are ignored.
    Empty input yields empty output.
    """
    scored = score_documents(
        documents,
        model or fit_ngram_model(documents),
        F.struct(F.col("lang").cast("string").alias("lang")).alias("language"),
        apply_text_udf(
            _compute_text_counts, _COUNTS_TYPE, F.make_valid_utf8(text_column())
        ).alias("counts"),
    ).withColumn("log_perplexity", F.col("surprisal") / (F.col("counts.n_lexical") + 1))
    n_words = F.col("counts.n_words")
    n_repeated = F.col("counts.n_repeat_words")
    bands = broadcast_if_small(
        checkpoint_to_shared_storage(
            _compute_perplexity_bands(scored.filter(n_words > 0), rules)
        )
    )
    fails_rules = (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )
    in_band = F.col("log_perplexity").between(F.col("band_low"), F.col("band_high"))
    return scored.join(bands, "language", "left").select(
        doc_id_from_key(),
        *(f"counts.{name}" for name in COUNT_COLUMNS),
        fails_rules.alias("base_failed"),
        (~fails_rules & F.coalesce(in_band, F.lit(True))).alias("kept"),
        "language.lang",
        "log_perplexity",
        "band_low",
        "band_high",
    )


def _compute_perplexity_bands(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's band from the quartiles of a histogram over all documents.

    The histogram has few rows per language, which keeps the window partitions small.
    """
    bucket = (F.rint(F.log("log_perplexity") * _BINS_PER_UNIT) / _BINS_PER_UNIT).alias(
        "level"
    )
    language_window = Window.partitionBy("language")
    cdf = F.sum("count").over(language_window.orderBy("level")) / F.sum("count").over(
        language_window
    )
    histogram = scored.groupBy("language", bucket).count().withColumn("reached", cdf)
    q1, median, q3 = (
        F.min(F.when(F.col("reached") >= quantile, F.col("level")))
        for quantile in (0.25, 0.5, 0.75)
    )
    lower_margin, upper_margin = (
        F.greatest(
            rules.band_spreads * 2 * distance, F.lit(math.log(rules.min_band_factor))
        )
        for distance in (median - q1, q3 - median)
    )
    return histogram.groupBy("language").agg(
        F.exp(median - lower_margin).alias("band_low"),
        F.exp(median + upper_margin).alias("band_high"),
    )


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = byte_lengths(tokens.values) > 0
    encoded_words = tokens.values.filter(is_word).dictionary_encode()
    vocabulary = encoded_words.dictionary
    word_ids = encoded_words.indices.to_numpy()
    doc_indices = tokens.value_parent_indices().to_numpy()[is_word].astype(np.int64)

    def sum_per_document(word_values: np.ndarray | None) -> np.ndarray:
        return np.bincount(doc_indices, word_values, len(texts)).astype(np.int64)

    text_bytes = texts.cast(pa.binary()).to_pylist()
    columns = [
        sum_per_document(None),
        sum_per_document(pc.utf8_length(vocabulary).to_numpy()[word_ids]),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in text_bytes],
        [_count_duplicate_lines(text) for text in text_bytes],
        sum_per_document(_in_repeated_window(word_ids, doc_indices)),
        sum_per_document(
            np.asarray(pc.match_substring_regex(vocabulary, r"[\pL\pN]"))[word_ids]
        ),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_COUNTS_TYPE))


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _in_repeated_window(word_ids: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words in any window that occurs more than once in its document."""
    is_repeated = np.zeros(len(word_ids), bool)
    starts = np.flatnonzero(
        doc_indices[: 1 - REPEAT_WINDOW] == doc_indices[REPEAT_WINDOW - 1 :]
    )
    window_ids = doc_indices[starts]
    for shift in range(REPEAT_WINDOW):
        composite_keys = window_ids * len(word_ids) + word_ids[starts + shift]
        window_ids = np.unique(composite_keys, return_inverse=True)[1]
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    for shift in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + shift] = True
    return is_repeated
