"""Staging: clean, cast and classify raw lines using the current business rules. A projection with no shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import built_once
from tallyhouse.functions.money import LINE_MONEY, PRICE, line_revenue
from tallyhouse.functions.rules import SALE, current_type, has_type, is_product
from tallyhouse.functions.text import strip_whitespace
from tallyhouse.sources.tables import SOURCE_COLUMNS, read_raw


@built_once
def _cleaned_columns() -> tuple[Column, ...]:
    return (
        F.col("invoice").alias("invoice_no"),
        F.col("stockcode").alias("stock_code"),
        strip_whitespace("description").alias("description"),
        F.col("quantity"),
        F.col("invoicedate").alias("invoice_ts"),
        F.col("invoicedate").cast("date").alias("invoice_date"),
        F.col("price").cast(PRICE).alias("unit_price"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        strip_whitespace("country").alias("country"),
    )


@built_once
def _derived_columns() -> tuple[Column, ...]:
    return (
        line_revenue().cast(LINE_MONEY).alias("revenue"),
        current_type().alias("transaction_type"),
    )


def stage(raw_df: DataFrame) -> DataFrame:
    """Return one staged line per source line, for batch or streaming input. Lineage columns pass through unchanged."""
    lineage_cols = [name for name in raw_df.columns if name not in SOURCE_COLUMNS]
    return raw_df.select(*_cleaned_columns(), *lineage_cols, *_derived_columns())


def filter_sales(lines: DataFrame) -> DataFrame:
    """Return sale lines, including guest sales."""
    return lines.filter(has_type(SALE))


def filter_customer_sales(lines: DataFrame) -> DataFrame:
    """Return sale lines with a non-null customer id."""
    return filter_sales(lines).filter(F.col("customer_id").isNotNull())


def filter_product_sales(lines: DataFrame) -> DataFrame:
    """Return sale lines for products only, including guest sales."""
    return filter_sales(lines).filter(is_product())


def stage_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, cast and classify every raw line using the current business rules, and compute its revenue.

    No lines are dropped, not even duplicates: each gets a transaction type, and downstream jobs filter on the types
    they need. Revenue is quantity times price in exact cents, or null if either is missing.
    """
    return stage(read_raw(spark, data_dir))
