"""Approximate aggregations using fixed-size, mergeable sketches, for when an exact result isn't worth the shuffle."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.functions.money import money_total
from tallyhouse.period import AS_OF
from tallyhouse.sources.scratch import materialize, scratch_path
from tallyhouse.sources.sinks import overwrite
from tallyhouse.warehouse.marts import rfm_measures, score_sort_keys
from tallyhouse.warehouse.staging import (
    filter_customer_sales,
    filter_product_sales,
    filter_sales,
    stage_invoice_lines,
)

# 2^14 HyperLogLog registers: 16 KB per sketch and a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
ORDER_VALUE_PERCENTILES = (25, 50, 75, 90, 99)
# With k set to half the counters, the top-k count error is below FREQUENT_ITEM_ERROR as a fraction of all rows.
FREQUENT_ITEM_COUNTERS = 10_000
FREQUENT_ITEM_ERROR = 0.0005
# Merge per-partition sketches in groups of this size so that no single task receives them all.
SKETCHES_PER_MERGE = 1024


def monthly_summaries(lines: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of customers and invoices, one row per month."""
    return (
        filter_sales(lines)
        .groupBy(dates.month_start("invoice_date").alias("month_start"))
        .agg(
            F.hll_sketch_agg("customer_id", DISTINCT_SKETCH_BITS).alias("customers"),
            F.hll_sketch_agg("invoice_no", DISTINCT_SKETCH_BITS).alias("invoices"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts at four grains from `monthly_summaries`, without rescanning the invoice lines."""
    year = F.year("month_start").cast("string")
    periods = {
        "month": dates.year_month("month_start"),
        "quarter": F.concat_ws("-Q", year, F.quarter("month_start")),
        "year": year,
        "all": F.lit("all"),
    }
    labels = F.map_from_arrays(F.lit(list(periods)), F.array(*periods.values()))
    return (
        sketches.select("*", F.explode(labels).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("customers", "invoices")
            ]
        )
    )


def estimate_order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate monthly order value quantiles, without interpolation.

    An order consists of one invoice's sale lines and is assigned to the month of the earliest.
    """
    fractions = [percentile / 100 for percentile in ORDER_VALUE_PERCENTILES]
    return (
        filter_sales(lines)
        .groupBy("invoice_no")
        .agg(F.min("invoice_date").alias("day"), money_total("revenue").alias("value"))
        .groupBy(dates.year_month("day").alias("year_month"))
        .agg(
            F.count("*").alias("order_count"),
            F.percentile_approx("value", fractions, QUANTILE_ACCURACY).alias("values"),
        )
        .select(
            "year_month",
            "order_count",
            *[
                F.col("values")[index].alias(f"p{pct}")
                for index, pct in enumerate(ORDER_VALUE_PERCENTILES)
            ],
        )
    )


def estimate_rfm_scores(lines: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute each RFM score as 1 plus the number of approximate quintile boundaries the customer's value exceeds."""
    measures = rfm_measures(filter_customer_sales(lines), ["customer_id"], as_of)
    customers = materialize(measures.withColumn("monetary", F.zeroifnull("monetary")))
    values = {score: value.cast("double") for score, value in score_sort_keys().items()}
    boundaries = customers.agg(
        *[
            F.percentile_approx(value, [0.2, 0.4, 0.6, 0.8], QUANTILE_ACCURACY)
            for value in values.values()
        ]
    ).first()
    return customers.withColumns(
        {
            score: sum(
                ((value > boundary).cast("int") for boundary in quintiles or ()),
                F.lit(1),
            )
            for (score, value), quintiles in zip(values.items(), boundaries)
        }
    )


def find_frequent_products(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all products that appear on at least `min_share` of the sale lines.

    False positives are at most 0.1 percentage points below the threshold.
    """
    if min_share < 2 * FREQUENT_ITEM_ERROR:
        raise ValueError(
            f"the sketch can't tell shares below {2 * FREQUENT_ITEM_ERROR}"
        )
    top_k = F.expr(
        f"approx_top_k(stock_code, {FREQUENT_ITEM_COUNTERS // 2}, {FREQUENT_ITEM_COUNTERS})"
    )
    return (
        filter_product_sales(lines)
        .select(
            "stock_code",
            F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(top_k.alias("leaders"), F.count("*").alias("lines"))
        .withColumn("total_lines", F.sum("lines").over(Window.partitionBy()))
        .select(F.inline("leaders").alias("stock_code", "lines"), "total_lines")
        .groupBy("stock_code")
        .agg(
            F.sum("lines").alias("estimated_lines"),
            F.max("total_lines").alias("total_lines"),
        )
        .filter(
            F.col("estimated_lines")
            >= F.col("total_lines") * (min_share - FREQUENT_ITEM_ERROR)
        )
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate distinct customers and invoices per month, quarter, year and overall.

    Exact distinct counts aren't additive, so each new period would need another scan. Sketches are mergeable, so
    any period can be estimated from a few kilobytes, usually within 2%.
    """
    sketches = monthly_summaries(stage_invoice_lines(spark, data_dir))
    return estimate_distinct_counts(
        overwrite(sketches, target or scratch_path(spark, "monthly_summaries"))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and approximate order value quantiles for each month.

    A few wholesale orders skew the mean far above the typical order. Each quantile's rank error is at most 0.1%.
    """
    return estimate_order_value_quantiles(stage_invoice_lines(spark, data_dir))


def approx_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute RFM scores from approximate quintile boundaries, avoiding a sort and giving ties the same score.

    By contrast, the exact quintiles of `mart_rfm` must split customers with the same order count between two scores.
    """
    return estimate_rfm_scores(stage_invoice_lines(spark, data_dir), as_of)


def approx_frequent_products(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find products on at least `min_share` (default 0.5%) of all sale lines, using a single-pass top-k sketch.

    There are no false negatives, and the count error is less than 0.05% of all lines.
    """
    return find_frequent_products(stage_invoice_lines(spark, data_dir), min_share)
