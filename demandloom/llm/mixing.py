"""Mix sources to target weights using full copies and Pareto order sampling (Rosén, 1997).

If a source's target is 1.4 times its size, every document is included once and the remaining 0.4
is sampled without replacement. Each document gets an inclusion probability, and documents are
ranked by the odds of a uniform random number divided by the odds of that probability. Like the
targets, the sample size is measured in words: the sample is the prefix of the ranking closest to
the remaining word budget, so a source misses its target by at most half a document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandloom.llm.documents import (
    KEY,
    WORD_PATTERN,
    key_columns,
    text_column,
    unwrap_documents,
    wrap_documents,
)
from demandloom.operators.joins import broadcast_if_small
from demandloom.operators.ranking import with_rank, with_running_total
from demandloom.scratch import checkpoint_to_shared_storage

_RANDOM_BITS = 52


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, nulls last."""
    sources = documents.select(
        F.col("source").cast("string").alias("source")
    ).distinct()
    cycle_index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    weight = F.lit([float(value) for value in cycle])[cycle_index].alias("weight")
    return with_rank(sources, [F.asc_nulls_last("source")]).select("source", weight)


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    total_ratio: float = 1.5,
    max_copies: int = 2,
    priority: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Return the documents with the number of `copies` of each to include in the mix.

    A budget of `total_ratio` times the total word count is split in proportion to the `weight` of
    each `source` in `weights`. Each `target` is capped at `max_copies` times `source_size`, and the
    excess is redistributed. `size` is a document's word count and `taken` is the word count across
    all its copies. Its `inclusion` probability is proportional to `priority`, which by default
    grows with the logarithm of its size so that short fragments are upsampled less. Sampling is
    deterministic given the ids, texts and `seed`.

    Null texts have size 0, and documents without words only get the full copies. A null source is
    treated as a separate source, sources without a weight get no copies, and a null priority is 0.
    Duplicate rows are each counted, and are sampled together. Ties are broken by the smaller id.
    Other columns are preserved unless they share a name with an output column. Long texts are never
    split. Empty input yields empty output.
    """
    size = F.regexp_count(text_column(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    clamped_priority = (
        F.lit(0.0)
        if priority is None
        else F.greatest(priority.cast("double"), F.lit(0.0))
    )
    sampling_units = checkpoint_to_shared_storage(
        documents.select(
            *key_columns(),
            _null_safe_source_key(),
            size,
            clamped_priority.alias("priority"),
        )
        .groupBy(*KEY, "origin", "size")
        .agg(F.sum("size").alias("words"), F.max("priority").alias("priority"))
    )
    if priority is None:
        sampling_units = sampling_units.withColumn("priority", F.log1p("size"))
    source_totals = sampling_units.groupBy("origin").agg(
        F.sum("words").alias("source_size"),
        # Sum as decimal so the result does not depend on the order of addition.
        F.sum((F.col("words") * F.col("priority")).cast("decimal(38,9)")).alias("mass"),
    )
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted_sources = checkpoint_to_shared_storage(
        source_totals.join(source_weights, "origin", "left").fillna({"weight": 0.0})
    )
    targets = _with_targets(weighted_sources, total_ratio, max_copies)

    sampled = _pareto_sample(
        sampling_units.join(broadcast_if_small(targets), "origin"), seed
    )
    copies = (F.col("whole") + F.col("sampled").cast("int")).cast("int")
    return unwrap_documents(
        wrap_documents(documents, *key_columns(), _null_safe_source_key()).join(
            sampled, [*KEY, "origin"]
        ),
        **{
            name: F.col(name) for name in ("size", "source_size", "target", "inclusion")
        },
        copies=copies,
        taken=copies * F.col("size"),
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row `copies` times."""
    return unwrap_documents(
        wrap_documents(mixed, F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    )


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _with_targets(sources: DataFrame, total_ratio: float, max_copies: int) -> DataFrame:
    """Add each source's `target`, split into full copies (`whole`) and remaining words (`owed`)."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = (max_copies * size).cast("double")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = words_per_weight * weight > cap
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            total_ratio * F.sum(size)
            - max_copies * F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped
    full_copies = F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0))
    return sources.withColumn(
        "target", F.least(words_per_weight * weight, cap)
    ).withColumns({"whole": full_copies, "owed": F.col("target") - full_copies * size})


def _pareto_sample(sampling_units: DataFrame, seed: int) -> DataFrame:
    """Add `inclusion` and `sampled`. Ranking is range-partitioned, so it scales to large sources."""
    raw_probability = F.try_divide(
        F.col("owed") * F.col("priority"), F.col("mass").cast("double")
    )
    inclusion = F.least(F.coalesce(raw_probability, F.lit(0.0)), F.lit(1.0))
    random_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *KEY), 64 - _RANDOM_BITS)
    uniform = (random_bits + 0.5) / 2**_RANDOM_BITS
    odds_ratio = F.try_divide(uniform * (1 - inclusion), (1 - uniform) * inclusion)
    ranked = with_running_total(
        sampling_units.withColumns({"inclusion": inclusion, "odds_ratio": odds_ratio}),
        "reached",
        F.col("words"),
        [F.asc_nulls_last("odds_ratio"), *KEY],
        within=["origin"],
    )
    midpoint = F.col("reached") - F.col("words") / 2
    return ranked.withColumn(
        "sampled", (F.col("words") > 0) & (midpoint < F.col("owed"))
    )
