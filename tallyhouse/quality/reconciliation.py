"""Control totals that reconcile line counts and revenue across layers and between the current and legacy rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start, year_month
from tallyhouse.functions.money import MONEY, line_revenue, money_total, total
from tallyhouse.functions.rules import (
    NET_REVENUE_TYPES,
    NO_SEGMENT,
    SALE,
    current_type,
    has_type,
    legacy_type,
)
from tallyhouse.legacy.lines import clean, distinct_lines
from tallyhouse.legacy.reports import segment_by_customer_country
from tallyhouse.operators.grouped import highest
from tallyhouse.period import CALENDAR_END, CALENDAR_START
from tallyhouse.sources.tables import read_raw
from tallyhouse.warehouse.marts import rfm_from_staged_lines
from tallyhouse.warehouse.staging import stage, stage_invoice_lines


def type_totals(lines: DataFrame) -> DataFrame:
    """Aggregate the staged lines by transaction type."""
    return lines.groupBy("transaction_type").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("customer_id").isNull()).alias("guest_lines"),
        F.count_distinct("invoice_no").alias("invoices"),
        total("quantity").alias("units"),
        money_total("revenue").alias("revenue"),
        has_type(*NET_REVENUE_TYPES).alias("in_net_revenue"),
    )


def layer_totals(
    lines: DataFrame, first_day: date = CALENDAR_START, last_day: date = CALENDAR_END
) -> DataFrame:
    """Compute monthly control totals per layer. Lines are aggregated once into a few subtotals, then rolled up."""
    subtotals = lines.groupBy(
        month_start("invoice_date").alias("month_start"),
        F.col("invoice_date").between(first_day, last_day).alias("dated"),
        F.col("stock_code").isNotNull().alias("coded"),
        has_type(SALE).alias("sold"),
        F.col("customer_id").isNull().alias("guest"),
    ).agg(F.count("*").alias("lines"), F.sum("revenue").alias("revenue"))
    in_calendar, has_stock_code, is_sale, is_guest = map(
        F.col, ("dated", "coded", "sold", "guest")
    )
    return subtotals.groupBy(year_month("month_start").alias("year_month")).agg(
        total("lines").alias("fact_lines"),
        total("lines", ~in_calendar).alias("outside_calendar"),
        total("lines", in_calendar & ~has_stock_code).alias("without_product"),
        total("lines", in_calendar & has_stock_code).alias("mart_lines"),
        money_total("revenue").alias("fact_revenue"),
        money_total("revenue", in_calendar & has_stock_code).alias("mart_revenue"),
        money_total("revenue", is_sale).alias("sale_revenue"),
        money_total("revenue", is_sale & is_guest).alias("guest_revenue"),
        money_total("revenue", is_sale & ~is_guest).alias("customer_revenue"),
    )


def type_differences(raw: DataFrame) -> DataFrame:
    """Aggregate lines by current and legacy transaction type, including pairs where the types match."""
    lines = stage(raw.withColumn("legacy_type", legacy_type()))
    return lines.groupBy(
        F.col("transaction_type").alias("current_type"), "legacy_type"
    ).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("invoice_no").alias("invoices"),
        money_total("revenue").alias("revenue"),
    )


def revenue_bridge(raw: DataFrame) -> DataFrame:
    """Bridge current to legacy net revenue in one pass over distinct lines, using `copies` for pre-dedup totals."""
    lines = distinct_lines(raw).select(
        month_start("invoicedate").alias("month_start"),
        "copies",
        line_revenue().alias("revenue"),
        current_type().isin(*NET_REVENUE_TYPES).alias("current"),
        legacy_type().isin(*NET_REVENUE_TYPES).alias("legacy"),
    )
    monthly_totals = lines.groupBy("month_start").agg(
        money_total(F.col("revenue") * F.col("copies"), F.col("current")).alias(
            "current_net"
        ),
        F.sum(F.col("copies") - 1).alias("removed_lines"),
        money_total("revenue", F.col("current")).alias("distinct_net"),
        money_total("revenue", F.col("legacy")).alias("legacy_net"),
    )
    return monthly_totals.select(
        year_month("month_start").alias("year_month"),
        "current_net",
        "removed_lines",
        (F.col("distinct_net") - F.col("current_net"))
        .cast(MONEY)
        .alias("duplicate_effect"),
        (F.col("legacy_net") - F.col("distinct_net")).cast(MONEY).alias("rule_effect"),
        "legacy_net",
    )


def segment_differences(raw: DataFrame) -> DataFrame:
    """Compare legacy and current RFM segments. A customer's legacy segment is that of their highest-spend country."""
    current_segments = rfm_from_staged_lines(stage(raw)).select(
        "customer_id", F.col("segment").alias("current"), "monetary"
    )
    legacy_segments = (
        segment_by_customer_country(clean(raw))
        .groupBy(F.col("customer_id").cast("bigint").alias("customer_id"))
        .agg(
            highest("segment", F.col("monetary")).alias("legacy"),
            F.count("*").alias("countries"),
        )
    )
    return (
        legacy_segments.join(current_segments, "customer_id", "full")
        .groupBy(
            *[
                F.coalesce(ruleset, F.lit(NO_SEGMENT)).alias(f"{ruleset}_segment")
                for ruleset in ("legacy", "current")
            ]
        )
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("countries") > 1).alias("split_customers"),
            money_total("monetary").alias("current_revenue"),
        )
    )


def transaction_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines, invoices, units and revenue per transaction type, and whether the type counts as net revenue.

    Every raw line is counted in exactly one row, so the report shows everything that net revenue excludes.
    """
    return type_totals(stage_invoice_lines(spark, data_dir))


def revenue_reconciliation(
    spark: SparkSession,
    data_dir: str,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
) -> DataFrame:
    """Reconcile the fact table's monthly line counts and revenue with the wide mart and the customer analyses.

    This explains why reports disagree: the wide mart excludes lines without a product or outside the calendar, and
    the customer analyses exclude guests.
    """
    return layer_totals(stage_invoice_lines(spark, data_dir), first_day, last_day)


def ruleset_type_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines, invoices and revenue for each pair of current and legacy transaction types.

    Rows where the two types differ cover the lines that switching rule sets would reclassify.
    """
    return type_differences(read_raw(spark, data_dir))


def ruleset_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the monthly gap between current and legacy net revenue into deduplication and reclassification effects.

    Current net revenue plus the two effects equals legacy net revenue, to the cent.
    """
    return revenue_bridge(read_raw(spark, data_dir))


def ruleset_segment_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers for each pair of legacy and current RFM segments.

    Totals can match even when campaign lists differ. This shows how many customers would change segment because of
    the rules alone, and how many of them the legacy rules split by country.
    """
    return segment_differences(read_raw(spark, data_dir))
