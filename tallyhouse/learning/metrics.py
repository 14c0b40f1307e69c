"""Forecast error metrics."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import ratio


class ForecastError(NamedTuple):
    """Error metrics for a forecast. Either is None if there is no data to compare."""

    mean_absolute_error: float | None
    total_over_actual: float | None


def compute_forecast_error(
    df: DataFrame, forecast_col: str, actual_col: str
) -> ForecastError:
    """Compute the mean absolute error and the ratio of total forecast to total actual."""
    abs_error = F.abs(F.col(forecast_col) - F.col(actual_col))
    return ForecastError(
        *df.agg(F.avg(abs_error), ratio(F.sum(forecast_col), F.sum(actual_col))).first()
    )
