"""Spark session setup for the CLI. Every job can also run in a caller-provided session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    # Joins on product or warehouse rely on adaptive query execution to handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Panel data compresses to a few bytes per row, so even small files benefit from several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Jobs share most of their generated code, which is only fast after JIT compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

ROWS_PER_PARTITION = 500_000

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def build_session(
    app_name: str = "demandloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which `settings` can override."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings within a `with` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def use_small_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Use partitions small enough to group full panel rows by series without spilling.

    Spark sizes partitions by compressed bytes, and a panel is about 50 times larger in memory.
    """
    size_settings = {
        "spark.sql.files.maxPartitionBytes": "3m",
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    }
    return configured(spark, size_settings)


def scale_shuffle_partitions(panel: DataFrame) -> AbstractContextManager[None]:
    """Use at least one shuffle partition per `ROWS_PER_PARTITION` rows of a stored table.

    Spark coalesces small partitions, but never splits large ones for an aggregation or a window.
    """
    spark = panel.sparkSession
    current_partitions = spark.conf.get(
        _INITIAL_PARTITIONS, spark.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = max(int(current_partitions), panel.count() // ROWS_PER_PARTITION)
    return configured(spark, {_INITIAL_PARTITIONS: str(n_partitions)})
