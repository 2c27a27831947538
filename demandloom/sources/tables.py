"""Readers for input tables at `<data_dir>/<name>.parquet`, either a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from demandloom.schemas import SCHEMAS
from demandloom.sources.files import exists

MAX_BYTES_PER_BATCH = 64 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw daily panel, which may contain exact duplicate rows for a series day."""
    return read_table(spark, data_dir, "inventory_days")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, processing any backlog in size-limited micro-batches."""
    if not exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(f"{table_path(data_dir, name)} doesn't exist")
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        .parquet(pattern)
    )
