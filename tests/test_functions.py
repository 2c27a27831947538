from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from demandloom.arrow_batches import create_small_dataframe
from demandloom.functions import metrics
from demandloom.functions.arithmetic import clip_at_zero, rounded_ratio, softplus
from demandloom.functions.dates import calendar_columns, date_literal


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


@pytest.mark.parametrize("digits", [1, 2, 3])
def test_rounded_ratio_rounds_exact_quotient_half_even(spark, digits):
    pairs = [
        (numerator, denominator)
        for numerator in range(-50, 2700, 5)
        for denominator in (0, 4, 28, 1000, 2000)
    ]
    df = create_small_dataframe(spark, pairs, "top bigint, bottom bigint")
    ratio = rounded_ratio(F.col("top"), F.col("bottom"), digits)
    for numerator, denominator, rounded in df.select("*", ratio).collect():
        assert rounded == (
            float(round(Fraction(numerator, denominator), digits))
            if denominator
            else None
        )


def test_clip_at_zero_preserves_nulls(spark):
    values = [F.lit(value).cast("double") for value in (-0.5, None, 2.0)]
    assert evaluate(spark, *map(clip_at_zero, values)) == (0.0, None, 2.0)


def test_softplus_is_finite_at_both_extremes(spark):
    values = [softplus(F.lit(value)) for value in (-5000.0, 0.0, 5000.0)]
    assert evaluate(spark, *values) == pytest.approx((0.0, 0.693147, 5000.0))


@pytest.mark.parametrize(
    ("day", "expected"),
    [
        (date(2024, 2, 29), {"is_month_end": 1, "is_quarter_end": 0, "day_of_week": 3}),
        (
            date(2024, 12, 30),
            {"week_of_year": 1, "days_to_year_end": 1, "day_of_week": 0},
        ),
        (date(2024, 12, 31), {"is_quarter_end": 1, "days_to_year_end": 0}),
        (date(2023, 10, 1), {"is_quarter_start": 1, "is_weekend": 1, "quarter": 4}),
    ],
)
def test_calendar_columns_on_boundary_dates(spark, day, expected):
    calendar = calendar_columns(date_literal(day))
    assert evaluate(spark, *[calendar[name] for name in expected]) == tuple(
        expected.values()
    )


def test_zero_demand_is_excluded_from_mape_but_not_mae_or_rmse(spark):
    rows = [(10, 8.0), (20, 26.0), (0, 3.0), (None, 1.0), (5, None)]
    df = create_small_dataframe(spark, rows, "actual bigint, forecast double")
    assert df.agg(*metrics.accuracy("forecast")).first() == pytest.approx(
        (25.0, 11 / 3, (49 / 3) ** 0.5)
    )


@pytest.mark.parametrize(
    ("first", "second", "best"),
    [(2.0, 1.0, "b"), (1 + 1e-12, 1.0, "a"), (None, None, None)],
)
def test_best_model_breaks_ties_by_listed_order(spark, first, second, best):
    mapes = {"a": F.lit(first).cast("double"), "b": F.lit(second).cast("double")}
    assert evaluate(spark, metrics.best_model(mapes)) == (best,)
