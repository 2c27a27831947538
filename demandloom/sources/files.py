"""File listing and small-file I/O on any Hadoop file system that Spark is configured to use."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark writes this file last, so a table without it is incomplete.
SUCCESS_MARKER = "_SUCCESS"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _glob_statuses(spark: SparkSession, pattern: str) -> list[JavaObject]:
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return list(file_system.globStatus(path) or [])


def find_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    return [status.getPath().toString() for status in _glob_statuses(spark, pattern)]


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_glob_statuses(spark, path))


def fingerprint(spark: SparkSession, table_path: str) -> str:
    """Fingerprint a table by path, file count, size and mtime to detect appends and overwrites."""
    file_system, path = _resolve_hadoop_path(spark, table_path)
    summary = file_system.getContentSummary(path)
    table_status = file_system.getFileStatus(path)
    # Object stores have no modification time for directories, so also check the success marker.
    markers = (
        _glob_statuses(spark, f"{table_path}/{SUCCESS_MARKER}")
        if table_status.isDirectory()
        else []
    )
    modified_at = max(
        status.getModificationTime() for status in [table_status, *markers]
    )
    full_path = table_status.getPath().toString()
    return f"{full_path} files={summary.getFileCount()} bytes={summary.getLength()} at={modified_at}"


def read_text(spark: SparkSession, path: str) -> str:
    file_system, source_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(source_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    file_system, target_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.draft")
    with closing(file_system.create(temp_path, True)) as stream:
        stream.write(text.encode())
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{path} has been written by someone else")
