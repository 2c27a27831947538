"""Detect license notices with n-gram matching and diagonal voting.

Each rolling word n-gram of a document is hashed and joined to its positions in the templates. Each
hit votes for a *diagonal*: its document position minus its template position. All hits of an exact
copy fall on one diagonal, while each inserted or deleted word shifts later hits to an adjacent one,
so nearby diagonals are merged into a band. Bands that are not exact matches are joined back to the
document's words, extended to cover the whole template, and verified by word-level edit distance.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandloom.arrow_batches import create_small_dataframe
from demandloom.llm.documents import KEY, doc_id_from_key, key_columns, text_column
from demandloom.llm.license_templates import KEY_PHRASES, NOTICES, Template
from demandloom.operators.joins import broadcast_if_small
from demandloom.scratch import checkpoint_to_shared_storage

# After ASCII lowercasing, a word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Templates are broadcast, so any that exceed these limits are rejected.
MAX_TEMPLATE_WORDS = 20_000
MAX_TOTAL_WORDS = 500_000

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_FIRST_SYMBOL, _UNMATCHED = "A", "?"
_BLOCK_ROWS = 10_000


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = KEY_PHRASES + NOTICES,
    gram_words: int = 3,
    max_drift: int = 4,
    min_score: float = 0.8,
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_words` and `matches` sorted by position.

    Each match has a zero-based `first_word` and `last_word`, a `template` index, a `label`, and a
    `score` above `min_score`, defined as 1 - edit distance / template word count. Diagonals up to
    `max_drift` apart are merged, but exact matches are always reported separately with a score of
    1. An inexact match is dropped if it overlaps a better match of the same template. A template
    shorter than `gram_words` is treated as a single n-gram.

    Null or empty texts have no words and no matches, and long texts are not truncated. Duplicate
    rows and rows with null ids each produce an output row. Other columns are ignored. Empty input
    yields empty output.
    """
    template_ngrams, encoded_templates, ngram_sizes = _build_template_tables(
        documents.sparkSession, templates, gram_words
    )
    doc_columns = [*KEY, "n_words"]
    diagonals = (
        _find_ngram_hits(documents, template_ngrams, ngram_sizes)
        .groupBy(
            *doc_columns,
            "template",
            "n_grams",
            (F.col("at") - F.col("place")).alias("diagonal"),
        )
        .agg(
            F.collect_set(F.struct("at", "place")).alias("votes"),
            F.count_if(F.col("template").isNull()).alias("n_rows"),
        )
        .withColumn("exact", F.size("votes") == F.col("n_grams"))
        .repartition(*KEY)
    )
    diagonal_window = Window.partitionBy(*KEY, "template").orderBy("exact", "diagonal")
    drift = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    n_rows = F.sum("n_rows").alias("n_rows")
    bands = checkpoint_to_shared_storage(
        diagonals.withColumn("opens_band", F.col("exact") | (drift > max_drift))
        .withColumn("band", F.count_if("opens_band").over(diagonal_window))
        .withColumn(
            "n_votes", F.sum(F.size("votes")).over(Window.partitionBy(*KEY, "template"))
        )
        .groupBy(*doc_columns, "template", "n_votes", "band", "exact")
        .agg(
            F.min(F.array_min("votes")).alias("first"),
            F.max(F.array_max("votes")).alias("last"),
            n_rows,
        )
    ).join(F.broadcast(encoded_templates), "template", "left")
    exact_match = _match_struct(
        F.col("first.at"), F.col("last.at") + F.col("gram_size") - 1, F.lit(1.0)
    )
    fuzzy_matches = _verify_candidates(
        documents, bands.filter(~F.col("exact")), encoded_templates, min_score
    )
    return (
        bands.select(
            *doc_columns, "n_rows", F.when(F.col("exact"), exact_match).alias("match")
        )
        .unionByName(fuzzy_matches, allowMissingColumns=True)
        .groupBy(doc_columns)
        .agg(F.sort_array(F.collect_set("match")).alias("matches"), n_rows)
        .withColumn("matches", _suppress_overlapping_matches(F.col("matches")))
        .transform(_replicate_rows)
        .select(doc_id_from_key(), "n_words", "matches")
    )


def _match_struct(first_word: Column, last_word: Column, score: Column) -> Column:
    return F.struct(
        first_word.cast("long").alias("first_word"),
        last_word.cast("long").alias("last_word"),
        "template",
        "label",
        score.alias("score"),
    )


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Drop inexact matches that overlap a better match of the same template.

    Several bands can extend over the same notice, and only the best one should be reported.
    """

    def ranking_key(match: Column) -> Column:
        return F.array(match["score"], -match["first_word"], -match["last_word"])

    def overlaps_better_match(candidate: Column) -> Column:
        return F.exists(
            matches,
            lambda other: (other["template"] == candidate["template"])
            & (other["first_word"] <= candidate["last_word"])
            & (other["last_word"] >= candidate["first_word"])
            & (ranking_key(other) > ranking_key(candidate)),
        )

    return F.filter(
        matches, lambda match: (match["score"] == 1) | ~overlaps_better_match(match)
    )


def _replicate_rows(results: DataFrame) -> DataFrame:
    """Repeat each row `n_rows` times, exploding in blocks to avoid building one huge array."""
    block_starts = F.sequence(F.lit(0), F.col("n_rows") - 1, F.lit(_BLOCK_ROWS))
    block_rows = F.sequence(
        F.lit(1), F.least(F.col("n_rows") - F.col("start"), F.lit(_BLOCK_ROWS))
    )
    return results.withColumn("start", F.explode(block_starts)).withColumn(
        "row", F.explode(block_rows)
    )


def _build_template_tables(
    spark: SparkSession, templates: Sequence[Template], gram_words: int
) -> tuple[DataFrame, DataFrame, list[int]]:
    """Return template n-grams, templates encoded as one symbol per word, and the n-gram sizes."""
    tokenized = [
        re.findall(WORD_PATTERN, template.text.translate(_ASCII_LOWERCASE_TABLE))
        for template in templates
    ]
    lengths = [len(words) for words in tokenized]
    if not lengths or min(lengths) < 1 or max(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"need templates of 1 to {MAX_TEMPLATE_WORDS:,} words each")
    if sum(lengths) > MAX_TOTAL_WORDS:
        raise ValueError(f"the templates may have {MAX_TOTAL_WORDS:,} words in all")
    ngram_rows, template_rows = [], []
    for template_id, (template, words) in enumerate(zip(templates, tokenized)):
        size = min(gram_words, len(words))
        n_grams = len(words) - size + 1
        ngram_rows += [
            (template_id, n_grams, pos, " ".join(words[pos : pos + size]))
            for pos in range(n_grams)
        ]
        symbols = {
            word: chr(ord(_FIRST_SYMBOL) + pos) for pos, word in enumerate(words)
        }
        template_rows.append(
            (template_id, template.label, size, words, "".join(map(symbols.get, words)))
        )
    template_schema = "template int, label string, gram_size int, wording array<string>, spelling string"
    return (
        create_small_dataframe(
            spark, ngram_rows, "template int, n_grams int, place int, gram string"
        ),
        create_small_dataframe(spark, template_rows, template_schema),
        sorted({min(gram_words, length) for length in lengths}),
    )


def _tokenize_words() -> Column:
    lowercased = F.translate(
        text_column(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words")


def _find_ngram_hits(
    documents: DataFrame, template_ngrams: DataFrame, ngram_sizes: list[int]
) -> DataFrame:
    """Return the n-grams that documents share with templates, plus a sentinel row per document.

    `at` is the n-gram's position in the document and `place` is its position in the template.
    """

    def hash_ngram(words: list[Column], size: int) -> Column:
        return F.xxhash64(*words[:size], F.lit(size))

    gram_tokens = F.split("gram", " ")
    template_words = [F.get(gram_tokens, index) for index in range(max(ngram_sizes))]
    template_hash = F.coalesce(
        *(
            F.when(F.size(gram_tokens) == n, hash_ngram(template_words, n))
            for n in ngram_sizes
        )
    )

    shifted = [
        F.slice("words", 1 + shift, F.size("words"))
        for shift in range(max(ngram_sizes))
    ]
    doc_words = [F.col("next")[str(shift)] for shift in range(max(ngram_sizes))]
    hashes = [hash_ngram(doc_words, size) for size in ngram_sizes]
    # A null hash never matches a template, so it serves as the document's sentinel row.
    join_hashes = F.when(F.col("at") > 0, F.array(hashes)).otherwise(
        F.array(*hashes, F.lit(None))
    )
    doc_ngrams = (
        documents.select(*key_columns(), _tokenize_words())
        .withColumn("n_words", F.size("words").cast("long"))
        .select(
            *KEY,
            "n_words",
            F.posexplode_outer(F.arrays_zip(*shifted)).alias("at", "next"),
        )
        .withColumn("hash", F.explode(join_hashes))
    )
    # Compare the actual words to rule out hash collisions.
    ngram_text = F.array_join(F.slice(F.array(doc_words), 1, F.size(gram_tokens)), " ")
    is_hit = F.when(F.col("gram").isNotNull(), ngram_text == F.col("gram"))
    joined = doc_ngrams.join(
        F.broadcast(template_ngrams.withColumn("hash", template_hash)), "hash", "left"
    )
    return joined.filter(is_hit | F.col("hash").isNull())


def _verify_candidates(
    documents: DataFrame,
    bands: DataFrame,
    encoded_templates: DataFrame,
    min_score: float,
) -> DataFrame:
    """Score candidate bands by edit distance, setting `match` for those above `min_score`."""
    length = F.length("spelling")
    gram_size = F.col("gram_size")
    max_edits = F.floor(length * max(1 - min_score, 0)).cast("int")
    # One edit breaks at most `gram_size` n-grams, so documents with fewer votes cannot match.
    candidates = bands.filter(
        F.col("n_votes") >= length - gram_size + 1 - gram_size * max_edits
    ).withColumns(
        {
            "start": F.greatest(
                F.col("first.at") - F.col("first.place") - max_edits, F.lit(0)
            ),
            "stop": F.col("last.at") - F.col("last.place") + length + max_edits,
        }
    )

    def encode_word(word: Column) -> Column:
        position = F.array_position("wording", word)
        return F.substr(F.concat(F.lit(_UNMATCHED), "spelling"), position + 1, F.lit(1))

    band_start = F.col("first.at") - F.col("start")
    band_end = F.col("last.at") + gram_size - F.col("start")
    doc_prefix = F.left("spelled", band_start)
    template_prefix = F.left("spelling", "first.place")
    doc_suffix = F.substr("spelled", band_end + 1)
    template_suffix = F.substr("spelling", F.col("last.place") + gram_size + 1)
    begin, end = F.col("begin"), F.col("end")
    distance = F.levenshtein(
        F.substr("spelled", begin + 1, end - begin), F.col("spelling")
    )
    match = _match_struct(
        F.col("start") + begin, F.col("start") + end - 1, F.col("score")
    )
    return (
        _extract_excerpts(documents, candidates)
        .join(F.broadcast(encoded_templates), "template")
        .withColumn("spelled", F.array_join(F.transform("excerpt", encode_word), ""))
        .withColumn(
            "begin",
            band_start
            - _best_prefix_length(
                F.reverse(doc_prefix), F.reverse(template_prefix), max_edits
            ),
        )
        .withColumn(
            "end",
            band_end + _best_prefix_length(doc_suffix, template_suffix, max_edits),
        )
        .withColumn("score", (length - distance) / length)
        .select(
            *KEY, "n_words", F.when(F.col("score") > min_score, match).alias("match")
        )
    )


def _extract_excerpts(documents: DataFrame, bands: DataFrame) -> DataFrame:
    """Return each band with an `excerpt` of its document's words in the range [`start`, `stop`)."""
    band = F.struct("template", "first", "last", "start", "stop")
    bands_by_doc = checkpoint_to_shared_storage(
        bands.groupBy(*KEY, "n_words").agg(F.collect_list(band).alias("bands"))
    )

    def with_excerpt(band: Column) -> Column:
        excerpt = F.slice("words", band["start"] + 1, band["stop"] - band["start"])
        return band.withField("excerpt", excerpt)

    return (
        documents.select(*key_columns(), text_column().alias("text"))
        .join(broadcast_if_small(bands_by_doc), KEY)
        .select(*KEY, "n_words", "bands", _tokenize_words())
        .select(*KEY, "n_words", F.inline(F.transform("bands", with_excerpt)))
    )


def _best_prefix_length(encoded: Column, target: Column, max_edits: Column) -> Column:
    """Return the length of the shortest prefix of `encoded` closest in edit distance to `target`."""
    max_length = F.least(
        F.length(target) + max_edits, 2 * F.length(target), F.length(encoded)
    )
    min_length = F.least(F.greatest(F.length(target) - max_edits, F.lit(0)), max_length)

    def score_prefix(n: Column) -> Column:
        return F.struct(
            F.levenshtein(F.left(encoded, n), target).alias("edits"), n.alias("n")
        )

    # Moving the end by one word saves at most one edit, so skip the search if no prefix can match.
    baseline = score_prefix(F.least(F.length(target), max_length))
    best = F.array_min(F.transform(F.sequence(min_length, max_length), score_prefix))
    return F.when(baseline["edits"] > 2 * max_edits, baseline["n"]).otherwise(best["n"])
