"""Column profiling: summary statistics, quantiles and null counts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandloom.operators.joins import append_null_row
from demandloom.operators.ranking import with_running_total
from demandloom.scratch import checkpoint_to_shared_storage

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}

# KLL sketch size (k). A size of 2000 gives a normalized rank error of about 0.15%.
SKETCH_SIZE = 2000


def compute_summary_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per column, ignoring nulls.

    `percentile` would collect all distinct values of a column in one task. Instead, this counts
    each distinct value and finds its sorted position with a distributed running total.
    """
    values = F.array([F.col(name).cast("double") for name in columns])
    unpivoted_df = append_null_row(df).select(
        F.posexplode(values).alias("column_no", "value")
    )
    value_counts_df = checkpoint_to_shared_storage(
        unpivoted_df.groupBy("column_no", "value").agg(F.count("value").alias("n"))
    )
    value, frequency = F.col("value"), F.col("n")
    column_stats_df = value_counts_df.groupBy("column_no").agg(
        F.sum(frequency).alias("n_values"),
        F.try_divide(F.sum(value * frequency), F.sum(frequency)).alias("mean"),
    )
    cumulative_df = with_running_total(
        value_counts_df, "n_up_to", frequency, ["value"], within=["column_no"]
    )
    squared_deviations = F.sum(frequency * F.pow(value - F.col("mean"), 2))
    summary_df = (
        cumulative_df.join(F.broadcast(column_stats_df), "column_no")
        .groupBy(column_stats_df.columns)
        .agg(
            F.sqrt(F.try_divide(squared_deviations, F.col("n_values") - 1)).alias(
                "std"
            ),
            F.min(value).alias("min_value"),
            *[
                _exact_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ],
            F.max(value).alias("max_value"),
        )
    )
    column_name = F.get(F.lit(list(columns)), "column_no").alias("column_name")
    return summary_df.select(column_name, *summary_df.columns[1:])


def _exact_quantile(probability: float) -> Column:
    """Compute a quantile by linear interpolation between the two nearest sorted values."""

    def value_at(index: Column) -> Column:
        return F.min(F.when(F.col("n_up_to") > index, F.col("value")))

    position = probability * (F.col("n_values") - 1)
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * (position - F.floor(position))


def sketch_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    metrics: Mapping[str, Column],
    probabilities: Mapping[str, float],
    label_column: str,
) -> DataFrame:
    """Compute approximate quantiles of several metrics per group using bounded-size KLL sketches.

    Returns one row per group and metric with non-null values, with the metric name in `label_column`.
    """
    summaries = [
        F.struct(
            F.lit(name).alias(label_column),
            F.count(metric).alias("n_values"),
            F.kll_sketch_agg_double(metric.cast("double"), SKETCH_SIZE).alias("sketch"),
        )
        for name, metric in metrics.items()
    ]
    quantiles = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(probability)).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        df.groupBy(*group_by)
        .agg(F.array(summaries).alias("summaries"))
        .select(*group_by, F.inline("summaries"))
        .filter(F.col("n_values") > 0)
        .select(*group_by, label_column, "n_values", *quantiles)
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Return the null count of each column that contains nulls."""
    non_null_counts_df = df.agg(
        F.count("*").alias("n_rows"),
        *[F.count(name).alias(name) for name in df.columns],
    )
    return (
        non_null_counts_df.unpivot("n_rows", df.columns, "column_name", "n_present")
        .select(
            "column_name",
            (F.col("n_rows") - F.col("n_present")).alias("n_nulls"),
            "n_rows",
        )
        .filter(F.col("n_nulls") > 0)
    )
