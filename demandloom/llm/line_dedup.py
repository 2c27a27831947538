"""Deduplicate runs of lines across a corpus using winnowing.

Each window of `min_lines` line hashes selects its minimum as a fingerprint (Schleimer, Wilkerson
and Aiken, 2003). Identical windows select the same line, so duplicate runs of that length are
guaranteed to share a fingerprint. The occurrences of each shared fingerprint are joined and
extended in both directions. They are compared by grouping rather than pairwise: identical
extensions share a grouping key, and all but the earliest are duplicates. Overlapping matches are
then merged into maximal runs.

When each line is a whole paragraph, a long passage spans few lines, so shorter windows also qualify
if they contain at least `min_words` words.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandloom.llm.documents import (
    KEY,
    WHITESPACE,
    WORD_PATTERN,
    join_results,
    key_columns,
    original_column,
    text_column,
    unwrap_documents,
)
from demandloom.llm.skew import salted_join
from demandloom.scratch import checkpoint_to_shared_storage


def remove_repeated_lines(
    documents: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove runs of at least `min_lines` lines or `min_words` words that also occur earlier.

    Occurrences are ordered by `doc_id`, then by position, and are evaluated on the original input.
    Lines are compared after trimming whitespace. Blank lines neither count towards nor break a run,
    and are only removed between removed lines. `text` is rewritten, `removed_runs` lists the
    zero-based first and last line of each removed run, and `n_removed_lines` counts their lines.

    Every row is returned, even if all of its text is removed. Null or empty texts are unchanged,
    and long texts are not truncated. Null ids sort last. Duplicate rows are treated as one
    document, so they are not deduplicated against each other. Other columns are preserved unless
    they share a name with an output column. Empty input yields empty output.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    fingerprints = checkpoint_to_shared_storage(
        winnow_lines(documents, min_lines, min_words)
    )
    runs = checkpoint_to_shared_storage(
        _merge_overlapping_matches(_find_duplicate_matches(fingerprints, min_lines))
    )
    removed_runs = F.coalesce("runs", F.array())
    text = original_column("text").cast("string")
    return unwrap_documents(
        join_results(documents, runs, "left"),
        text=F.when(F.col("runs").isNull(), text).otherwise(
            _remove_line_runs(text, F.col("runs"))
        ),
        removed_runs=removed_runs,
        n_removed_lines=F.aggregate(
            removed_runs,
            F.lit(0),
            lambda acc, run: acc + run["last_line"] - run["first_line"] + 1,
        ).cast("long"),
    )


def winnow_lines(documents: DataFrame, window: int, min_words: int = 50) -> DataFrame:
    """Return one row per line whose hash is the minimum of some window, taking the last on ties.

    `position` is the line's rank among the document's non-blank lines. `hashes` and `lines` hold
    the hashes and line numbers of the surrounding lines, and `reaches` holds the indices of the
    `_window_extents` that select the line.
    """
    trimmed = F.btrim("content", F.lit(WHITESPACE))
    lines = (
        documents.select(*key_columns(), text_column().alias("text"))
        .select(*KEY, F.posexplode(F.split("text", "\n")).alias("line", "content"))
        .filter(trimmed != "")
        .groupBy(*KEY, "line")
        .agg(
            F.min(F.xxhash64(trimmed)).alias("fingerprint"),
            F.min(F.regexp_count("content", F.lit(WORD_PATTERN))).alias("n_words"),
        )
    )
    line_window = Window.partitionBy(KEY).orderBy("line")

    def collect_neighbours(name: str) -> Column:
        return F.array(
            [
                F.lead(name, shift).over(line_window)
                for shift in range(1 - window, window)
            ]
        )

    def is_window_minimum(lookback: int, length: int) -> Column:
        line_hash = F.col("fingerprint")
        hashes = F.col("hashes")
        centre = window - 1
        preceding_checks = [
            hashes[centre - step] >= line_hash for step in range(1, lookback + 1)
        ]
        following_checks = [
            hashes[centre + step] > line_hash for step in range(1, length - lookback)
        ]
        n_words = sum(
            F.col("sizes")[centre - lookback + step] for step in range(length)
        )
        is_valid_window = F.lit(True) if length == window else n_words >= min_words
        return reduce(
            operator.and_, preceding_checks + following_checks, is_valid_window
        )

    extent_indices = [
        F.when(is_window_minimum(*extent), index)
        for index, extent in enumerate(_window_extents(window))
    ]
    return (
        lines.select(
            *KEY,
            "fingerprint",
            F.row_number().over(line_window).alias("position"),
            collect_neighbours("fingerprint").alias("hashes"),
            collect_neighbours("line").alias("lines"),
            collect_neighbours("n_words").alias("sizes"),
        )
        .withColumn("reaches", F.array_compact(F.array(extent_indices)))
        .filter(F.size("reaches") > 0)
        .drop("sizes")
    )


def _window_extents(window: int) -> list[list[int]]:
    """Return `[lookback, length]` for every window that can contain a given line."""
    return [
        [lookback, length]
        for length in range(1, window + 1)
        for lookback in range(length)
    ]


def _find_duplicate_matches(fingerprints: DataFrame, window: int) -> DataFrame:
    """Expand shared fingerprints to their windows and return those that duplicate an earlier one."""
    shared_fingerprints = checkpoint_to_shared_storage(
        fingerprints.groupBy("fingerprint").count().filter(F.col("count") > 1)
    )
    extent = F.lit(_window_extents(window))[F.col("reach")]
    lookback, length = extent[0], extent[1]
    start_index = window - lookback
    candidates = checkpoint_to_shared_storage(
        salted_join(
            fingerprints, shared_fingerprints, "fingerprint", salt=[*KEY, "position"]
        )
        .withColumn("reach", F.explode("reaches"))
        .select(
            F.slice("hashes", start_index, length).alias("match"),
            F.struct(*KEY, (F.col("position") - lookback).alias("position")).alias(
                "place"
            ),
            F.element_at("lines", start_index).alias("first_line"),
            F.element_at("lines", start_index + length - 1).alias("last_line"),
        )
    )
    first_occurrences = checkpoint_to_shared_storage(
        candidates.groupBy("match")
        .agg(F.min("place").alias("earliest"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    return (
        salted_join(candidates, first_occurrences, "match", salt=["place"])
        .filter(F.col("place") > F.col("earliest"))
        .select("place.*", F.size("match").alias("length"), "first_line", "last_line")
    )


def _merge_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into a sorted array of `runs`."""
    position_window = Window.partitionBy(KEY).orderBy("position", "length")
    preceding_rows = position_window.rowsBetween(Window.unboundedPreceding, -1)
    is_run_start = F.col("position") > F.max(F.col("position") + F.col("length")).over(
        preceding_rows
    )
    return (
        matches.withColumn("opens_run", is_run_start)
        .withColumn("run", F.count_if("opens_run").over(position_window))
        .groupBy(*KEY, "run")
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
        )
        .groupBy(KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias(
                "runs"
            )
        )
    )


def _remove_line_runs(text: Column, runs: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        run_ends = F.array_prepend(runs["last_line"], -1)
        run_starts = F.array_append(runs["first_line"], F.size(lines))
        segments = F.zip_with(
            run_ends, run_starts, lambda a, b: F.slice(lines, a + 2, b - a - 1)
        )
        return F.array_join(F.flatten(segments), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per run.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
