"""The four reporting marts: the wide sales table, monthly growth, RFM scores and cohort retention.

The analyses accept any DataFrame of sale lines along with its customer key columns, so the same code
works for staged lines, the persisted fact table and the legacy rules.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.functions.keys import (
    UNKNOWN_COUNTRY,
    UNKNOWN_CUSTOMER,
    customer_hash_key,
    hash_key,
)
from tallyhouse.functions.money import LINE_MONEY, MONEY, percent
from tallyhouse.functions.rules import segment
from tallyhouse.operators.filters import BloomFilter
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import (
    fits_broadcast_threshold,
    materialize_if_large,
    star_join,
)
from tallyhouse.operators.ranking import with_ntiles
from tallyhouse.period import AS_OF, CALENDAR_END, CALENDAR_START
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, scratch_path
from tallyhouse.sources.sinks import overwrite
from tallyhouse.warehouse.dimensions import (
    CUSTOMER_COUNTRY_COLUMNS,
    PRODUCT_DESCRIPTION_COLUMNS,
    calendar_between,
    customer_dimension,
    materialize_label_counts,
    product_dimension,
)
from tallyhouse.warehouse.staging import (
    filter_customer_sales,
    filter_sales,
    stage_invoice_lines,
)

DAY_ATTRIBUTES = ("year", "month", "month_name", "day_name", "is_weekend")


def _join_dimensions(
    lines: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Join lines to products and customers on natural keys, to avoid hashing each line and shuffling the hashes."""
    customer_join_key = F.coalesce(
        F.col("customer_id").cast("string"), F.lit(UNKNOWN_CUSTOMER)
    )
    fact = lines.withColumn("buyer", customer_join_key).drop(
        "description", "customer_id", "country"
    )
    joined = star_join(
        fact,
        {
            "stock_code": products,
            "buyer": customers.withColumn("buyer", customer_join_key),
        },
    )
    return joined.select(*lines.columns, "customer_key")


def _apply_dimension_labels(
    lines: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    description_counts: DataFrame,
    country_counts: DataFrame,
) -> DataFrame:
    """Add `customer_key` and replace each line's description and country with the dimension values.

    A dimension holds each member's most frequent label, so most lines already match it. If the dimensions can't
    be broadcast, Bloom filters flag possible mismatches. Only flagged lines are shuffled for the product join,
    and only those with a possible country mismatch are also joined to customers.
    """
    if fits_broadcast_threshold(products) and fits_broadcast_threshold(customers):
        return _join_dimensions(lines, products, customers)

    def build_mismatch_filter(
        label_counts: DataFrame, dimension: DataFrame, columns: Sequence[str]
    ) -> BloomFilter:
        return BloomFilter(
            label_counts.select(*columns).subtract(dimension.select(*columns))
        )

    flagged = build_mismatch_filter(
        description_counts, products, PRODUCT_DESCRIPTION_COLUMNS
    ).mark(lines, "reworded")
    flagged = build_mismatch_filter(
        country_counts, customers, CUSTOMER_COUNTRY_COLUMNS
    ).mark(flagged, "moved")
    has_customer = F.col("customer_id").isNotNull()
    needs_customer_join = has_customer & F.col("moved")
    needs_join = F.col("reworded") | needs_customer_join
    customer_exprs = {
        "country": F.when(has_customer, F.col("country")).otherwise(UNKNOWN_COUNTRY),
        "customer_key": customer_hash_key(),
    }
    lines_to_join = materialize(
        flagged.filter(needs_join)
        .withColumn("description", F.lit(None).cast("string"))
        .drop("reworded")
    )
    product_joined = star_join(
        lines_to_join.filter(~needs_customer_join).drop("description"),
        {"stock_code": products},
    )
    country_resolved = union_all(
        df.select(*lines.columns).withColumns(customer_exprs)
        for df in (flagged.filter(~needs_join), product_joined)
    )
    return country_resolved.unionByName(
        _join_dimensions(
            lines_to_join.filter(needs_customer_join).select(*lines.columns),
            products,
            customers,
        )
    )


def wide_sales(
    lines: DataFrame,
    calendar: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    description_counts: DataFrame,
    country_counts: DataFrame,
) -> DataFrame:
    """Denormalize the staged lines with attributes from all three dimensions, dropping unmatched lines.

    `description_counts` and `country_counts` come from `materialize_label_counts` and must cover these lines. The
    calendar has at most 366 rows a year. It filters the lines first, but its columns are added last, after any shuffle.
    """
    detail_cols = [
        "invoice_no",
        "invoice_date",
        "transaction_type",
        "quantity",
        "unit_price",
        "revenue",
    ]
    fact = lines.select(
        dates.date_key("invoice_date").alias("date_key"),
        *PRODUCT_DESCRIPTION_COLUMNS,
        *CUSTOMER_COUNTRY_COLUMNS,
        *detail_cols,
    )
    fact_in_range = fact.join(
        F.broadcast(calendar.select("date_key")), "date_key", "semi"
    )
    enriched = _apply_dimension_labels(
        fact_in_range, products, customers, description_counts, country_counts
    )
    return enriched.join(F.broadcast(calendar), "date_key").select(
        "invoice_no",
        "invoice_date",
        *DAY_ATTRIBUTES,
        "stock_code",
        "description",
        "customer_id",
        "country",
        "customer_key",
        "transaction_type",
        "quantity",
        "unit_price",
        "revenue",
    )


def revenue_per_month(sale_lines: DataFrame) -> DataFrame:
    """Return year_month, year, month and total revenue, which is null if every line in the month has null revenue."""
    by_month = sale_lines.groupBy(
        dates.month_start("invoice_date").alias("month_start")
    )
    return by_month.agg(F.sum("revenue").cast(MONEY).alias("revenue")).select(
        dates.year_month("month_start").alias("year_month"),
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        "revenue",
    )


def with_growth(monthly_revenue: DataFrame) -> DataFrame:
    """Add growth over the previous available month. The unpartitioned window holds only one row per month."""
    prev_revenue = F.col("prev_month_revenue")
    lagged = monthly_revenue.withColumn(
        "prev_month_revenue", F.lag("revenue").over(Window.orderBy("year", "month"))
    )
    return lagged.withColumn(
        "mom_growth_pct",
        percent(F.col("revenue") - prev_revenue, prev_revenue, 2).cast(LINE_MONEY),
    )


def monthly_growth(sale_lines: DataFrame) -> DataFrame:
    """Return revenue for each month with sales, the previous such month's revenue and the percentage growth."""
    return with_growth(revenue_per_month(sale_lines))


def rfm_measures(
    sale_lines: DataFrame, customer_cols: Sequence[str], as_of: date = AS_OF
) -> DataFrame:
    """Compute each customer's days since last sale, distinct invoice count and revenue (null if null on every line)."""
    return sale_lines.groupBy(*customer_cols).agg(
        F.datediff(F.lit(as_of), F.max("invoice_date")).alias("recency_days"),
        F.count_distinct("invoice_no").alias("frequency"),
        F.sum("revenue").cast(MONEY).alias("monetary"),
    )


def score_sort_keys(prefix: str = "") -> dict[str, Column]:
    """Map each score column to the expression that sorts customers from worst to best."""
    return {
        f"{prefix}r_score": -F.col(f"{prefix}recency_days"),
        f"{prefix}f_score": F.col(f"{prefix}frequency"),
        f"{prefix}m_score": F.col(f"{prefix}monetary"),
    }


def with_segments(
    measures: DataFrame, tie_breakers: Sequence[Column | str]
) -> DataFrame:
    """Add exact quintile scores and the segment. Customers with equal measures are ordered by `tie_breakers`."""
    return with_ntiles(measures, score_sort_keys(), tie_breakers).withColumn(
        "segment", segment()
    )


def rfm_from_staged_lines(lines: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Build the RFM mart directly from staged lines, retaining customer_id. Keys are hashed once per customer."""
    measures = rfm_measures(filter_customer_sales(lines), ["customer_id"], as_of)
    return with_segments(
        measures.select(hash_key("customer_id").alias("customer_key"), "*"),
        ["customer_key"],
    )


def cohort_activity(sale_lines: DataFrame, customer_cols: Sequence[str]) -> DataFrame:
    """Return one row per customer and active month, with month_start, revenue, cohort_month and month_number.

    Lines are aggregated by month first, so even the largest customer's window partition has at most one row per month.
    """
    return (
        sale_lines.groupBy(
            *customer_cols, dates.month_start("invoice_date").alias("month_start")
        )
        .agg(F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_month",
            F.min("month_start").over(Window.partitionBy(*customer_cols)),
        )
        .withColumn("month_number", dates.months_apart("cohort_month", "month_start"))
    )


def cohort_retention(sale_lines: DataFrame, customer_cols: Sequence[str]) -> DataFrame:
    """Compute monthly retention per cohort. All members buy in month 0, so the peak active count is the cohort size."""
    return (
        cohort_activity(sale_lines, customer_cols)
        .groupBy("cohort_month", "month_number")
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn(
            "retention_pct",
            percent("active_customers", "cohort_size", 1).cast("decimal(4,1)"),
        )
    )


def _with_binary_customer_key(sales: DataFrame) -> DataFrame:
    """Drop unknown customers and convert `customer_key` to binary, which preserves sort order at half the size."""
    key = F.col("customer_key")
    return sales.filter(key != UNKNOWN_CUSTOMER).withColumn(
        "customer_key", F.unhex(key)
    )


def rfm_by_customer_key(sales: DataFrame, as_of: date) -> DataFrame:
    """Build the RFM mart from sales that identify customers by hash key."""
    scored = with_segments(
        rfm_measures(_with_binary_customer_key(sales), ["customer_key"], as_of),
        ["customer_key"],
    )
    return scored.withColumn("customer_key", F.lower(F.hex("customer_key")))


def retention_by_customer_key(sales: DataFrame) -> DataFrame:
    """Build the cohort retention mart from sales that identify customers by hash key."""
    return cohort_retention(_with_binary_customer_key(sales), ["customer_key"])


def mart_sales(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
) -> DataFrame:
    """Write and return the wide sales table: the fact table joined to all three dimensions.

    The dashboard can then query it without joins. Lines with a null stock code or a date outside the calendar have no
    matching dimension row and are dropped; `revenue_reconciliation` reports the difference.
    """
    lines = stage_invoice_lines(spark, data_dir)
    description_counts, country_counts = materialize_label_counts(lines, lines)
    dimension_builders = {
        "products": lambda: materialize_if_large(
            product_dimension(description_counts, "count", tallied=True)
        ),
        "customers": lambda: materialize_if_large(
            customer_dimension(country_counts, "count", tallied=True)
        ),
    }
    products, customers = run_concurrently(spark, dimension_builders).values()
    wide_df = wide_sales(
        lines,
        calendar_between(spark, first_day, last_day),
        products,
        customers,
        description_counts,
        country_counts,
    )
    return overwrite(wide_df, target or scratch_path(spark, "mart_sales"))


def mart_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly sales revenue, including guests, with growth over the previous month that had sales.

    Growth is null for the first month and after a month with zero revenue. Partial months are not adjusted;
    see `year_over_year_revenue` for a like-for-like comparison.
    """
    return monthly_growth(filter_sales(stage_invoice_lines(spark, data_dir)))


def mart_rfm(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value, quintile scores and segment.

    Segments identify customers to reward, nurture or win back. Each score splits customers into five equal groups,
    5 being the best, with ties broken by customer key for deterministic results. Guests are excluded.
    """
    return rfm_from_staged_lines(stage_invoice_lines(spark, data_dir), as_of).drop(
        "customer_id"
    )


def mart_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each first-purchase cohort that buys again in each later month.

    This shows the cohort age at which customers churn. Age is measured in calendar months, and months with no active
    customers have no row. Guests are excluded.
    """
    return cohort_retention(
        filter_customer_sales(stage_invoice_lines(spark, data_dir)), ["customer_id"]
    )
