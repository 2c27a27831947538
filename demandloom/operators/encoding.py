"""Ordinal and target encoding of categorical features.

Cardinality grows with the number of products, so encodings are stored as a (`feature`, `value`,
`code`) lookup table and applied with joins instead of being collected into a dictionary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandloom.operators.joins import broadcast_if_small
from demandloom.operators.ranking import with_rank
from demandloom.scratch import checkpoint_to_shared_storage

UNSEEN_ORDINAL_CODE = -1.0
UNSEEN_TARGET_CODE = 0.0


def fit_ordinal_encoding(df: DataFrame, features: list[str]) -> DataFrame:
    """Encode each value as its zero-based index in the feature's sorted distinct values."""
    combinations_df = df.select(features).distinct()
    values_df = checkpoint_to_shared_storage(
        combinations_df.unpivot([], features, "feature", "value").distinct()
    )
    ranked_df = with_rank(values_df, ["value"], within=["feature"])
    return ranked_df.select("feature", "value", (F.col("rank") - 1.0).alias("code"))


def fit_target_encoding(
    df: DataFrame,
    features: list[str],
    residual: Column,
    prior_weight: int,
    n_rows: Column | None = None,
) -> DataFrame:
    """Encode each value as its mean residual, smoothed with `prior_weight` zero-residual rows.

    Smoothing shrinks rare values towards 0, which is also the code for unseen values. If
    `residual` is a pre-aggregated sum, `n_rows` gives the number of rows it covers.
    """
    row_count = F.count(residual) if n_rows is None else F.sum(n_rows)
    combinations_df = df.groupBy(features).agg(
        F.sum(residual).alias("residual"), row_count.alias("n")
    )
    return (
        combinations_df.unpivot(["residual", "n"], features, "feature", "value")
        .groupBy("feature", "value")
        .agg((F.sum("residual") / (F.sum("n") + prior_weight)).alias("code"))
    )


def encoded_column_name(feature: str) -> str:
    return f"{feature}_code"


def apply_encoding(
    df: DataFrame, codes_df: DataFrame, features: Sequence[str], unseen_code: float
) -> DataFrame:
    """Add a `<feature>_code` column for each feature. `codes_df` should be materialized."""
    for feature in features:
        lookup_df = codes_df.filter(F.col("feature") == feature).select(
            F.col("value").alias(feature),
            F.col("code").alias(encoded_column_name(feature)),
        )
        df = df.join(broadcast_if_small(lookup_df), feature, "left")
    return df.fillna(
        unseen_code, [encoded_column_name(feature) for feature in features]
    )
