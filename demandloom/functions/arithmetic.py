"""Rounding, clipping and other arithmetic expressions with explicit null handling."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def as_indicator(condition: Column) -> Column:
    """Cast a boolean condition to 1 or 0 so it can be summed and averaged."""
    return condition.cast("int")


def single_bit_mask(position: Column) -> Column:
    """Return a bigint with only the bit at `position` (0 to 63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))


def sum_columns(terms: Iterable[Column]) -> Column:
    return reduce(add, terms)


def sum_or_zero(value: Column | str) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Divide two integers with half-even rounding. Return null if the denominator is 0.

    Scaling before dividing keeps ties exact: 267.5 is representable as a double, but 2.675 is not.
    """
    scale = float(10**digits)
    return F.rint(F.try_divide(numerator * scale, denominator)) / scale


def to_hundredths(value: Column) -> Column:
    """Scale by 100 and round to the nearest integer, which is exact for two-decimal values."""
    return F.rint(value * 100.0)


def clip_at_zero(value: Column | str) -> Column:
    """Replace negative values with 0. Unlike `greatest`, this preserves nulls."""
    value = as_column(value)
    return F.when(value < 0, 0).otherwise(value)


def softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) in a numerically stable form that avoids overflow."""
    return clip_at_zero(value) + F.log1p(F.exp(-F.abs(value)))


def weighted_mean(weights: Mapping[str, float]) -> Column:
    """Return the row-wise weighted mean of the columns named in `weights`."""
    return sum_columns(F.col(name) * weight for name, weight in weights.items()) / sum(
        weights.values()
    )


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def array_mean(values: Column) -> Column:
    """Return the mean of an array of non-null values, or null if it is empty."""
    return F.try_divide(array_sum(values), F.size(values))
