"""Clean lines using the legacy rules: exact duplicates are removed first, and countries are not normalised."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import built_once
from tallyhouse.functions.money import LINE_MONEY, PRICE, line_revenue
from tallyhouse.functions.rules import legacy_type
from tallyhouse.functions.text import strip_whitespace, placeholder_to_null
from tallyhouse.operators.partitions import spread
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.sinks import overwrite
from tallyhouse.sources.tables import SOURCE_COLUMNS, read_raw

log = logging.getLogger(__name__)


def distinct_lines(raw: DataFrame) -> DataFrame:
    """Deduplicate source lines on their raw values, with each line's occurrence count in `copies`."""
    return (
        spread(raw, *SOURCE_COLUMNS)
        .groupBy(*SOURCE_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )


@built_once
def _clean_columns() -> tuple[Column, ...]:
    return (
        F.col("invoice").alias("invoice_no"),
        F.col("stockcode").alias("stock_code"),
        placeholder_to_null(F.col("description")).alias("description"),
        F.col("quantity"),
        F.col("invoicedate").alias("invoice_date"),
        F.col("price").cast(PRICE).alias("unit_price"),
        F.col("customer_id").cast("bigint").cast("string").alias("customer_id"),
        F.col("country"),
        legacy_type().alias("transaction_type"),
        line_revenue().alias("revenue"),
    )


def clean_without_dedup(raw: DataFrame) -> DataFrame:
    """Clean and classify lines without deduplicating, which avoids a shuffle when duplicates don't affect the result.

    Revenue keeps a type wide enough for any quantity, so an outlier can be quarantined instead of overflowing.
    """
    return raw.withColumn("description", strip_whitespace("description")).select(
        *_clean_columns()
    )


def clean(raw: DataFrame) -> DataFrame:
    """The distinct source lines, cleaned and classified. Lines that only cleaning makes equal both stay."""
    return clean_without_dedup(distinct_lines(raw))


def legacy_clean_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the distinct raw lines, cleaned and classified by the legacy rules, and log the duplicate count.

    The yearly sheets overlap and lines get entered twice, so the legacy rules count each distinct line once. They
    also treat accounting codes as adjustments, and placeholder descriptions such as 'nan' as null.
    """
    raw = read_raw(spark, data_dir)
    lines = clean(raw).withColumn("revenue", F.col("revenue").cast(LINE_MONEY))
    stored = overwrite(lines, target or scratch_path(spark, "clean_lines"))
    log.info("removed %d repeated lines", raw.count() - stored.count())
    return stored
