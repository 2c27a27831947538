"""Strict CSV field parsing.

`from_csv` tolerates malformed quoting and parses "1e3" or " 7" as numbers. These expressions
return null instead, so that ingestion can quarantine such lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'
_DATE_PATTERN = r"\A(?!0000)([0-9]{4}-[0-9]{2}-[0-9]{2})\z"
_DECIMAL_PATTERN = r"\A([0-9]++(?:\.[0-9]++)?)\z"
_INTEGER_PATTERN = r"\A([0-9]++)(?:\.0)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into raw fields, stopping before the first one with malformed quoting."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1)


def has_valid_quoting(line: Column, fields: Column) -> Column:
    return F.array_join(fields, ",") == line


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled ones. Return null if it is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_strict(text: Column, data_type: DataType) -> Column:
    """Parse a field as `data_type`. Return null if it is malformed or out of range."""

    def extract_and_cast(pattern: str) -> Column:
        return F.regexp_extract(text, pattern, 1).try_cast(data_type)

    match data_type:
        case StringType():
            return text
        case DateType():
            return extract_and_cast(_DATE_PATTERN)
        case DoubleType():
            return F.nullif(extract_and_cast(_DECIMAL_PATTERN), F.lit(float("inf")))
        case IntegerType() | LongType():
            return extract_and_cast(_INTEGER_PATTERN)
    raise TypeError(f"no strict CSV form is defined for {data_type.simpleString()}")
