"""Parse raw CSV lines into typed panel rows and report skipped and rejected lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from demandloom.columns import DATE, SERIES_DAY_KEY
from demandloom.functions.arithmetic import sum_or_zero
from demandloom.functions.csv_fields import (
    parse_strict,
    has_valid_quoting,
    split_fields,
    unquote,
)
from demandloom.schemas import PANEL_COLUMNS, PANEL_SCHEMA

OPTIONAL_COLUMNS = ("unit_cost", "shelf_life_days", "demand_units", "inventory_level")

_HEADER_PATTERN = rf'\A(?:{DATE}|"{DATE}")(?:,|\z)'


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into typed columns and add its `status` and, if rejected, the `reason`.

    Null lines, empty lines and headers are 'skipped'. Malformed lines never fail the job.
    Materialize the result before filtering: predicate pushdown would split the line once per field.
    """
    line = F.col("line_text")
    parsed_columns = {
        field.name: parse_strict(_raw_field_value(field), field.dataType)
        for field in PANEL_SCHEMA
    }
    is_skipped = line.isNull() | (line == "") | line.rlike(_HEADER_PATTERN)
    status = (
        F.when(F.col("is_skipped"), "skipped")
        .when(F.col("reason").isNull(), "accepted")
        .otherwise("rejected")
    )
    return (
        lines_df.withColumns({"fields": split_fields(line), "is_skipped": is_skipped})
        .withColumn("texts", F.transform("fields", unquote))
        .withColumns(parsed_columns)
        .withColumn("reason", F.when(~F.col("is_skipped"), _first_validation_error()))
        .select(*lines_df.columns, status.alias("status"), "reason", *PANEL_COLUMNS)
    )


def get_accepted_rows(classified_df: DataFrame) -> DataFrame:
    return classified_df.filter(F.col("status") == "accepted").select(
        "line_id", *PANEL_COLUMNS
    )


def get_rejected_lines(classified_df: DataFrame) -> DataFrame:
    rejected_df = classified_df.filter(F.col("status") == "rejected")
    return rejected_df.select("line_id", "file_name", "line_text", "reason")


def audit_files(classified_df: DataFrame) -> DataFrame:
    """Summarize each file: line counts by status, and accepted rows' duplicates, dates and demand."""
    status = F.col("status")

    def if_accepted(value: Column) -> Column:
        return F.when(status == "accepted", value)

    n_accepted = F.count_if(status == "accepted")
    return classified_df.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(status == "skipped").alias("n_skipped"),
        n_accepted.alias("n_accepted"),
        F.count_if(status == "rejected").alias("n_rejected"),
        (n_accepted - F.count_distinct(if_accepted(F.struct(SERIES_DAY_KEY)))).alias(
            "n_repeated"
        ),
        F.min(if_accepted(F.col(DATE))).alias("first_date"),
        F.max(if_accepted(F.col(DATE))).alias("last_date"),
        sum_or_zero(if_accepted(F.col("demand_units"))).alias("total_demand"),
    )


def _raw_field_value(field: StructField) -> Column:
    return F.get("texts", PANEL_COLUMNS.index(field.name))


def _first_validation_error() -> Column:
    errors = [
        F.when(
            ~has_valid_quoting(F.col("line_text"), F.col("fields")), "broken quoting"
        ),
        F.when(F.size("fields") != len(PANEL_COLUMNS), "wrong number of fields"),
    ]
    for field in PANEL_SCHEMA:
        is_empty = _raw_field_value(field).isNull()
        if field.name not in OPTIONAL_COLUMNS:
            errors.append(F.when(is_empty, f"missing {field.name}"))
        if field.dataType != StringType():
            errors.append(
                F.when(~is_empty & F.col(field.name).isNull(), f"invalid {field.name}")
            )
    return F.coalesce(*errors, F.when(F.col("promotion") > 1, "invalid promotion"))
