"""Output folders for a job's tables and reports."""

import logging
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from demandloom.scratch import get_shared_dir
from demandloom.session import configured
from demandloom.sources.files import SUCCESS_MARKER, exists

log = logging.getLogger(__name__)

CONCURRENT_WRITES = 6
PREVIEW_ROWS = 20

# Always overwrite the entire table and write a success marker, regardless of cluster defaults.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}

# Each task keeps one writer open per output partition and only falls back to sorting beyond this
# limit. Every open writer buffers a Parquet row group, so row groups are kept small.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}
_PARTITIONED_OPTIONS = {
    "parquet.block.size": str(4 * 1024 * 1024),
    "compression": "zstd",
}


class MissingTableError(FileNotFoundError):
    """Raised when a required table is missing or only partially written."""


@dataclass(frozen=True)
class OutputFolder:
    """A folder of named Parquet tables. Writing to an existing name overwrites only that table."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def subfolder(self, name: str) -> "OutputFolder":
        return OutputFolder(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        return exists(self.spark, f"{self.path(name)}/{SUCCESS_MARKER}")

    def read(self, name: str) -> DataFrame:
        if not self.has(name):
            raise MissingTableError(
                f"{self.path(name)} is missing or only half-written"
            )
        return self.spark.read.parquet(self.path(name))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back so that downstream steps don't recompute it."""
        writer = df.write.mode("overwrite").options(**_WRITE_OPTIONS)
        if partition_by:
            writer = writer.options(**_PARTITIONED_OPTIONS).partitionBy(*partition_by)
            with configured(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
                writer.parquet(self.path(name))
        else:
            writer.parquet(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(df.columns)
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently so that small writes don't leave the cluster idle."""
        wrap_thread_target = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
            futures = {
                name: pool.submit(wrap_thread_target(self.write), name, df)
                for name, df in tables.items()
            }
            return {name: future.result() for name, future in futures.items()}

    def report(self, **reports: DataFrame) -> None:
        """Write report tables to the `reports` subfolder and log a preview of each."""
        for name, df in self.subfolder("reports").write_all(reports).items():
            if log.isEnabledFor(logging.INFO):
                preview = df.limit(PREVIEW_ROWS).toPandas().to_string(index=False)
                log.info("%s\n%s", self.path(f"reports/{name}"), preview)


def resolve_output_folder(
    spark: SparkSession, job_name: str, out_dir: str | None
) -> OutputFolder:
    """Return the folder at `out_dir` if given, otherwise a new one in shared storage."""
    root = (
        str(out_dir)
        if out_dir
        else f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, root)
    return OutputFolder(spark, root)
