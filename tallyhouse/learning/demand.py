"""Weekly demand forecast per product: its smoothed level times last year's seasonal growth for the same weeks.

Few products sell enough to estimate their own seasonality, so growth is pooled across products.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import total
from tallyhouse.learning.metrics import compute_forecast_error
from tallyhouse.sources.scratch import materialize
from tallyhouse.warehouse.staging import filter_product_sales, stage_invoice_lines

log = logging.getLogger(__name__)

FIRST_WEEK = date(2011, 11, 7)
WEEKS_PER_YEAR = 52
# Exponential smoothing factor: the latest week's weight in a product's level. Older weights decay geometrically.
SMOOTHING = 0.25
# Pseudo-count added to last year's actual and expected units, so low volumes have little effect on growth.
PRIOR_UNITS = 500


def seasonal_growth(actual: float, expected: float) -> float:
    """Return last year's ratio of actual to expected units, shrunk towards 1 when the expected volume is low."""
    weight = expected / (expected + PRIOR_UNITS)
    return ((actual + PRIOR_UNITS) / (expected + PRIOR_UNITS)) ** weight


def _smoothed_level(value_col: str, before_week: int) -> Column:
    """Express exponential smoothing as a weighted sum aggregate, which avoids sorting and filling missing weeks."""
    weeks_back = before_week - 1 - F.col("week")
    return total(
        SMOOTHING * F.pow(F.lit(1 - SMOOTHING), weeks_back) * F.col(value_col),
        weeks_back >= 0,
    )


def forecast_weekly_demand(
    lines: DataFrame, first_week: date = FIRST_WEEK, weeks: int = 4
) -> DataFrame:
    """Return forecast and actual units for `weeks` weeks from `first_week`, for each previously sold product.

    Slow-moving products have no sales in most weeks, so their mean overstates a typical week. The level is
    therefore weighted by the probability of any sale in the week, which lowers the absolute error.
    """
    if not 0 < weeks <= WEEKS_PER_YEAR:
        raise ValueError(f"can forecast 1 to {WEEKS_PER_YEAR} weeks")
    week = F.col("week")
    products = materialize(
        filter_product_sales(lines)
        .groupBy(
            "stock_code",
            F.floor(F.datediff("invoice_date", F.lit(first_week)) / 7).alias("week"),
        )
        .agg(total("quantity").alias("units"), F.count("*").alias("lines"))
        .groupBy("stock_code")
        .agg(
            F.min(week).alias("first_sold"),
            _smoothed_level("units", 0).alias("units_level"),
            _smoothed_level("lines", 0).alias("lines_level"),
            _smoothed_level("units", -WEEKS_PER_YEAR).alias("level_last_year"),
            total("units", (week + WEEKS_PER_YEAR).between(0, weeks - 1)).alias(
                "units_last_year"
            ),
            F.array(*[total("units", week == offset) for offset in range(weeks)]).alias(
                "actuals"
            ),
        )
        .filter(F.col("first_sold") < 0)
    )
    established = products.filter(F.col("first_sold") < -WEEKS_PER_YEAR)
    growth = seasonal_growth(
        *established.agg(
            total("units_last_year"), total("level_last_year") * weeks
        ).first()
    )

    sale_probability = 1 - F.exp(-growth * F.col("lines_level"))
    return products.select(
        "*", F.posexplode("actuals").alias("ahead", "actual_units")
    ).select(
        "stock_code",
        F.date_add(F.lit(first_week), F.col("ahead") * 7).alias("week_start"),
        (growth * F.col("units_level") * sale_probability).alias("forecast_units"),
        "actual_units",
    )


def product_demand_forecast(
    spark: SparkSession, data_dir: str, first_week: date = FIRST_WEEK, weeks: int = 4
) -> DataFrame:
    """Return each product's forecast and actual weekly units, by default for four weeks of the peak season.

    The forecast uses only earlier data and indicates how much stock to order. Logs the error on the holdout weeks.
    """
    forecasts = forecast_weekly_demand(
        stage_invoice_lines(spark, data_dir), first_week, weeks
    )
    log.info(
        "on the held-out weeks: %s",
        compute_forecast_error(forecasts, "forecast_units", "actual_units"),
    )
    return forecasts
