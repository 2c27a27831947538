"""Shared helpers for text operators: reading text, building document keys and joining results.

A document is a row with `doc_id` and `text` columns. Null text is treated as empty. Operators that
compare documents identify them by a composite *key* of the id and a hash of the text, so rows with
the same id but different text stay distinct and duplicate rows get the same result. Null ids sort
last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID = "_id"
KEY = [ID, "_version"]

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = " \t\n\v\f\r"

_ROW = "_row"
_NULL_ID_SENTINEL = 2**63 - 1


def text_column() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes_column() -> Column:
    """Return the text as UTF-8 bytes."""
    return text_column().cast("binary")


def key_columns() -> list[Column]:
    """Return the document key columns. They are never null, so no null-safe join is needed."""
    key_exprs = [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)),
        F.xxhash64(text_column()),
    ]
    return [expr.alias(name) for expr, name in zip(key_exprs, KEY)]


def doc_id_from_key(key_id: str = ID) -> Column:
    """Recover the original `doc_id` from a key's id column."""
    return F.nullif(F.col(key_id), F.lit(_NULL_ID_SENTINEL)).alias("doc_id")


def wrap_documents(documents: DataFrame, *columns: Column) -> DataFrame:
    """Nest the original columns in a struct to avoid name collisions, and add `columns`."""
    return documents.select(F.struct("*").alias(_ROW), *columns)


def join_results(
    documents: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Wrap the documents and join them to `results`, which must have at most one row per key."""
    # Results are much smaller than the texts, and a shuffle hash join avoids sorting the texts.
    return wrap_documents(documents, *key_columns()).join(
        results.hint("shuffle_hash"), KEY, how
    )


def original_column(name: str) -> Column:
    """Return one of the original columns of a wrapped document."""
    return F.col(_ROW)[name]


def unwrap_documents(wrapped_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Restore the original columns and add `new_columns`, replacing any with the same name."""
    original_names = wrapped_df.schema[_ROW].dataType.names
    columns = {
        name.lower(): original_column(name).alias(name) for name in original_names
    }
    columns |= {name: column.alias(name) for name, column in new_columns.items()}
    return wrapped_df.select(*columns.values())
