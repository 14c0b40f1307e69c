"""Product sales analytics by country, season, volume and price. Service codes are excluded."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.functions.keys import country_or_unknown
from tallyhouse.functions.money import money_total, ratio, total
from tallyhouse.operators.grouped import highest, top_n_per_group
from tallyhouse.operators.ranking import with_ntiles
from tallyhouse.period import CALENDAR_START, WHOLE_YEARS
from tallyhouse.sources.tables import read_raw
from tallyhouse.warehouse.staging import (
    filter_product_sales,
    stage,
    stage_invoice_lines,
)

PEAK_MONTHS = (9, 10, 11)
OFF_PEAK_MONTHS = (12, 1, 2)

# Regression results below this magnitude are floating-point noise and are treated as zero.
EPSILON = 1e-9


def _revenue_and_units() -> list[Column]:
    return [money_total("revenue").alias("revenue"), total("quantity").alias("units")]


def get_top_products_by_country_month(lines: DataFrame, size: int = 10) -> DataFrame:
    """Return the top `size` products by revenue per country and month, breaking ties by stock code."""
    totals = (
        filter_product_sales(lines)
        .groupBy(
            country_or_unknown().alias("country"),
            dates.month_start("invoice_date").alias("month"),
            "stock_code",
        )
        .agg(*_revenue_and_units())
    )
    return top_n_per_group(
        totals, ["country", "month"], [F.desc("revenue"), "stock_code"], size
    ).select(
        "country",
        dates.year_month("month").alias("year_month"),
        "place",
        "stock_code",
        "revenue",
        "units",
    )


def build_product_profiles(lines: DataFrame) -> DataFrame:
    """Classify products by whether they rank in the exact top quintile for revenue, units, both or neither."""
    totals = (
        filter_product_sales(lines).groupBy("stock_code").agg(*_revenue_and_units())
    )
    scored = with_ntiles(
        totals,
        {"revenue_score": F.col("revenue"), "units_score": F.col("units")},
        ["stock_code"],
    )
    top_revenue = F.col("revenue_score") == 5
    top_units = F.col("units_score") == 5
    profile = (
        F.when(top_revenue & top_units, "best seller")
        .when(top_revenue, "hero")
        .when(top_units, "traffic driver")
    )
    return scored.withColumn("profile", profile.otherwise("other"))


def compute_seasonality(
    lines: DataFrame, first_day: date = CALENDAR_START, years: int = WHOLE_YEARS
) -> DataFrame:
    """Compute seasonality per product with units sold in the given years. Uniform demand has a `peak_index` of 1."""
    month = F.col("month")
    products = (
        filter_product_sales(lines)
        .filter(dates.within_years("invoice_date", first_day, years))
        .groupBy("stock_code", F.month("invoice_date").alias("month"))
        .agg(total("quantity").alias("month_units"))
        .groupBy("stock_code")
        .agg(
            total("month_units").alias("units"),
            total("month_units", month.isin(*PEAK_MONTHS)).alias("peak_units"),
            total("month_units", month.isin(*OFF_PEAK_MONTHS)).alias("lull_units"),
            highest(month, F.col("month_units")).alias("best_month"),
        )
    )
    peak_index = ratio("peak_units", "units") * (12 / len(PEAK_MONTHS))
    return products.filter(F.col("units") > 0).select(
        "stock_code",
        "units",
        "peak_units",
        "lull_units",
        peak_index.alias("peak_index"),
        "best_month",
    )


def estimate_elasticities(raw: DataFrame, min_lines: int = 20) -> DataFrame:
    """Fit a least-squares regression per product, using mergeable aggregates to avoid collecting its rows."""
    quantity = F.col("quantity")
    price = F.col("source_price")
    lines = filter_product_sales(
        stage(raw.withColumn("source_price", F.col("price")))
    ).filter((quantity > 0) & (price > 0))
    y, x = F.col("log_quantity"), F.col("log_price")
    fit_stats = {
        "elasticity": F.regr_slope(y, x),
        "intercept": F.regr_intercept(y, x),
        "r_squared": F.regr_r2(y, x),
    }
    return (
        lines.withColumns({"log_quantity": F.ln(quantity), "log_price": F.ln(price)})
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("line_count"),
            ((F.min(price) < F.max(price)) & (F.min(quantity) < F.max(quantity))).alias(
                "varies"
            ),
            *[
                F.when(F.abs(stat) < EPSILON, 0.0).otherwise(stat).alias(name)
                for name, stat in fit_stats.items()
            ],
        )
        .filter(F.col("varies") & (F.col("line_count") >= min_lines))
        .drop("varies")
    )


def top_products_by_country_month(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Return the top products (ten by default) by sales revenue per country and month, for dashboard filters."""
    return get_top_products_by_country_month(stage_invoice_lines(spark, data_dir), size)


def product_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's revenue and volume quintiles, and whether it leads in revenue, volume or both.

    Revenue leaders must stay in stock; volume leaders are candidates for promotion.
    """
    return build_product_profiles(stage_invoice_lines(spark, data_dir))


def product_seasonality(
    spark: SparkSession,
    data_dir: str,
    first_day: date = CALENDAR_START,
    years: int = WHOLE_YEARS,
) -> DataFrame:
    """Return each product's peak (autumn) and off-peak (winter) demand, and its best-selling month.

    Shows which products to stock up on before September. Only full trading years are included, so all months
    are weighted equally.
    """
    return compute_seasonality(stage_invoice_lines(spark, data_dir), first_day, years)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity with a log-log regression of quantity on price.

    An elasticity below -1 means lower prices were associated with more revenue per line. Products with fewer than
    20 priced lines, or with a constant price or quantity, can't be fitted and are excluded.
    """
    return estimate_elasticities(read_raw(spark, data_dir))
