"""The four dashboard reports under the legacy rules. All of them treat null revenue as 0."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import money_total, total
from tallyhouse.functions.rules import SALE, has_type, is_product
from tallyhouse.legacy.dimensions import CUSTOMER_NATURAL_KEY
from tallyhouse.legacy.lines import clean, clean_without_dedup
from tallyhouse.legacy.star import compute_product_totals, resolve_star_target
from tallyhouse.operators.grouped import highest
from tallyhouse.sources.tables import read_raw
from tallyhouse.warehouse import marts
from tallyhouse.warehouse.staging import filter_customer_sales, filter_sales


def compute_monthly_growth(lines: DataFrame) -> DataFrame:
    """Compute monthly sales revenue and its growth from clean lines of any transaction type."""
    return marts.with_growth(
        marts.revenue_per_month(filter_sales(lines)).withColumn(
            "revenue", F.zeroifnull("revenue")
        )
    )


def _assign_rfm_segments(
    sale_lines: DataFrame, key_cols: Sequence[str], tie_breakers: Sequence[Column | str]
) -> DataFrame:
    measures = marts.rfm_measures(sale_lines, key_cols).withColumn(
        "monetary", F.zeroifnull("monetary")
    )
    return marts.with_segments(measures, tie_breakers)


def segment_by_customer_country(lines: DataFrame) -> DataFrame:
    """Assign an RFM segment to each customer and country pair in clean lines, breaking ties by id, then country."""
    return _assign_rfm_segments(
        filter_customer_sales(lines),
        CUSTOMER_NATURAL_KEY,
        [F.col("customer_id").cast("bigint"), "country"],
    )


def segment_by_customer_key(sale_facts: DataFrame) -> DataFrame:
    """Assign an RFM segment to each customer key in dated sales facts, breaking ties by key."""
    return _assign_rfm_segments(sale_facts, ["customer_key"], ["customer_key"])


def aggregate_by_segment(customers: DataFrame) -> DataFrame:
    """Aggregate customer count and revenue per segment. Results depend on recency rank, not on the as-of date."""
    return customers.groupBy("segment").agg(
        F.count("*").alias("customers"), money_total("monetary").alias("total_revenue")
    )


def compute_segment_totals(lines: DataFrame) -> DataFrame:
    """Compute customer count and revenue per RFM segment from clean lines of any transaction type."""
    return aggregate_by_segment(segment_by_customer_country(lines))


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute cohort retention for the customer and country pairs in clean lines. Duplicates have no effect."""
    return marts.cohort_retention(filter_customer_sales(lines), CUSTOMER_NATURAL_KEY)


def get_best_sellers(
    lines: DataFrame, size: int = 10, line_count: str | None = None
) -> DataFrame:
    """Return the top `size` products by sales revenue, with their rank in `place`.

    Totals come from sale lines and the description from lines of every type, both in one pass. For pre-aggregated
    input, `line_count` names the column holding the number of lines per row.
    """
    is_sale = has_type(SALE)
    description_totals = (
        lines.filter(is_product())
        .groupBy("stock_code", "description")
        .agg(
            F.sum(line_count or F.lit(1)).alias("lines"),
            F.bool_or(is_sale).alias("sold"),
            total("revenue", is_sale).alias("revenue"),
            total("quantity", is_sale).alias("quantity"),
        )
    )
    products = description_totals.groupBy("stock_code").agg(
        F.bool_or("sold").alias("sold"),
        highest("description", F.col("lines"), F.col("description").isNotNull()).alias(
            "description"
        ),
        money_total("revenue").alias("total_revenue"),
        F.sum("quantity").alias("total_qty"),
    )
    sort_cols = [F.desc("total_revenue"), "stock_code"]
    best_sellers = products.filter("sold").drop("sold").orderBy(*sort_cols).limit(size)
    return best_sellers.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("place"), "*"
    )


def legacy_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales revenue and its growth, using the legacy rules on deduplicated lines.

    These figures match the dashboard exports; `ruleset_revenue_bridge` explains how the rule sets differ.
    """
    return compute_monthly_growth(clean(read_raw(spark, data_dir)))


def legacy_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and revenue per RFM segment, treating each customer and country pair as one customer.

    Scores are exact quintiles as in `mart_rfm`, but use the legacy rules on deduplicated lines.
    """
    return compute_segment_totals(clean(read_raw(spark, data_dir)))


def legacy_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohort retention under the legacy rules, treating each customer and country pair as one customer.

    A customer who buys from a second country therefore appears again in a later cohort.
    """
    return cohort_retention(clean_without_dedup(read_raw(spark, data_dir)))


def top_products(
    spark: SparkSession, data_dir: str, size: int = 10, star: str | None = None
) -> DataFrame:
    """Return the top `size` products by gross sales revenue, using the legacy rules on deduplicated lines.

    Postage and other service codes are excluded. Cancellations are not deducted; see `product_return_rates`. Pass
    a reload's target as `star` to read its tables instead, which avoids deduplicating again.
    """
    if star:
        return get_best_sellers(
            compute_product_totals(resolve_star_target(spark, star).read()),
            size,
            line_count="lines",
        )
    return get_best_sellers(clean(read_raw(spark, data_dir)), size)
