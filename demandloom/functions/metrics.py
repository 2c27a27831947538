"""Forecast accuracy metrics as aggregate expressions, usable with any grouping.

Rows with a null actual or forecast are ignored.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandloom.functions.arithmetic import as_column

# MAPEs within this tolerance tie, so distributed summation order cannot affect model selection.
MAPE_TOLERANCE = 1e-9


def error(forecast: Column | str) -> Column:
    """Return actual minus forecast, which is positive when the model under-forecasts."""
    return F.col("actual") - as_column(forecast)


def error_pct(forecast: Column | str) -> Column:
    """Return the absolute percentage error, or null if the actual is 0."""
    return F.try_divide(100.0 * F.abs(error(forecast)), F.col("actual"))


def mape(forecast: Column | str, where: Column | None = None) -> Column:
    """Return the mean absolute percentage error of rows with positive demand that match `where`."""
    is_included = F.col("actual") > 0
    if where is not None:
        is_included &= where
    return F.avg(F.when(is_included, error_pct(forecast)))


def mae(forecast: Column | str) -> Column:
    return F.avg(F.abs(error(forecast)))


def rmse(forecast: Column | str) -> Column:
    residual = error(forecast).cast("double")
    return F.sqrt(F.avg(residual * residual))


def accuracy(forecast: Column | str, prefix: str = "") -> list[Column]:
    """Return the `mape`, `mae` and `rmse` aggregate columns, with an optional name prefix."""
    return [
        mape(forecast).alias(f"{prefix}mape"),
        mae(forecast).alias(f"{prefix}mae"),
        rmse(forecast).alias(f"{prefix}rmse"),
    ]


def best_model(
    mapes: Mapping[str, Column], tolerance: float = MAPE_TOLERANCE
) -> Column:
    """Return the name of the model with the lowest MAPE, or null if all MAPEs are null.

    Ties go to the model listed first.
    """
    min_mape = F.array_min(F.array(*mapes.values()))
    return F.coalesce(
        *[F.when(value - min_mape <= tolerance, name) for name, value in mapes.items()]
    )
