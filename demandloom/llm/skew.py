"""Salted join of rows to their group aggregates, for heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT_BUCKET = 256
MAX_SALT_BUCKETS = 100_000

# Caps the broadcast size. Any key beyond the cap holds less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 4096


def salted_join(
    df: DataFrame, groups_df: DataFrame, key: str, salt: Sequence[str]
) -> DataFrame:
    """Inner-join `df` to `groups_df`, a materialised table with the row `count` for each `key`.

    Rows with a hot key are spread across salt buckets by hashing their `salt` columns, and the
    key's aggregate row is replicated to each bucket. Spark's built-in skew handling doesn't apply
    to a join that follows an aggregation.
    """
    n_buckets = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT_BUCKET), F.lit(MAX_SALT_BUCKETS)
    )
    groups_df = groups_df.withColumn("_lanes", n_buckets)
    hot_keys_df = (
        groups_df.select(key, "_lanes")
        .filter(F.col("_lanes") > 1)
        .orderBy(F.desc("_lanes"), key)
    )
    salt_bucket = F.pmod(F.xxhash64(*salt), F.coalesce("_lanes", F.lit(1)))
    salted_df = df.join(
        F.broadcast(hot_keys_df.limit(MAX_HOT_KEYS)), key, "left"
    ).withColumn("_lane", salt_bucket)
    replicated_df = groups_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
    )
    return (
        salted_df.drop("_lanes")
        .join(replicated_df.drop("_lanes"), [key, "_lane"])
        .drop("_lane")
    )
