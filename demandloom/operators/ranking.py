"""Global ranks and running totals that avoid a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandloom.scratch import checkpoint_to_shared_storage

_RANGE_BUCKET = "_slice"
_OFFSET = "_offset"


def with_running_total(
    df: DataFrame,
    output_column: str,
    amount: Column,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running total of `amount`, restarting for each `within` group.

    The input is range-partitioned. Each partition is summed independently and offset by the total
    of the preceding partitions, so only one row per partition is sent to a single task. Range
    boundaries are sampled, so the partitions are checkpointed before being read twice. `order_by`
    must have no ties.
    """
    partitioned_df = df.repartitionByRange(*within, *order_by)
    bucketed_df = checkpoint_to_shared_storage(
        partitioned_df.withColumn(_RANGE_BUCKET, F.spark_partition_id())
    )
    bucket_key = [*within, _RANGE_BUCKET]

    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(_RANGE_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        bucketed_df.groupBy(bucket_key)
        .agg(F.sum(amount).alias(_OFFSET))
        .withColumn(
            _OFFSET, F.coalesce(F.sum(_OFFSET).over(preceding_window), F.lit(0))
        )
    )
    cumulative_window = (
        Window.partitionBy(bucket_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col(_OFFSET) + F.sum(amount).over(cumulative_window)
    return bucketed_df.join(offsets_df, bucket_key).select(
        *df.columns, running_total.alias(output_column)
    )


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add `rank`, the 1-based row number in each `within` group."""
    return with_running_total(df, "rank", F.lit(1), order_by, within)


def rank_top_n(df: DataFrame, score_column: str, tie_breaker: str, n: int) -> DataFrame:
    """Return the top `n` rows by score, with `rank` and `relative_score` (ratio to the top score)."""
    order_by = [F.desc(score_column), F.asc(tie_breaker)]
    rank_window = Window.orderBy(*order_by)
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank", F.row_number().over(rank_window))
        .withColumn(
            "relative_score",
            F.try_divide(F.col(score_column), F.first(score_column).over(rank_window)),
        )
    )
