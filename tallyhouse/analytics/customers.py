"""Customer analytics: segment sizes and transitions, revenue concentration, win-back targets and country history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.keys import hash_key
from tallyhouse.functions.money import MONEY, money_total, ratio, total
from tallyhouse.functions.rules import (
    AT_RISK,
    NO_SEGMENT,
    SALE,
    has_type,
    is_product,
    segment,
)
from tallyhouse.operators.grouped import highest
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.ranking import with_ntiles, with_row_number
from tallyhouse.operators.timelines import value_runs
from tallyhouse.operators.windows import SplitWindow, group_sum, previous, running_sum
from tallyhouse.period import AS_OF
from tallyhouse.sources.scratch import materialize
from tallyhouse.warehouse.marts import score_sort_keys, rfm_from_staged_lines
from tallyhouse.warehouse.staging import filter_customer_sales, stage_invoice_lines

YEAR_BEFORE = AS_OF.replace(year=AS_OF.year - 1)


def compute_segment_shares(customers: DataFrame) -> DataFrame:
    """Aggregate the RFM mart by segment, with each segment's share of customers and revenue."""
    segments = customers.groupBy("segment").agg(
        F.count("*").alias("customers"),
        money_total("monetary").alias("total_revenue"),
        F.avg("recency_days").alias("avg_recency_days"),
        F.avg("frequency").alias("avg_frequency"),
    )
    global_window = Window.partitionBy()
    return segments.select(
        "segment",
        "customers",
        "total_revenue",
        ratio("customers", F.sum("customers").over(global_window)).alias(
            "customer_share"
        ),
        ratio("total_revenue", F.sum("total_revenue").over(global_window)).alias(
            "revenue_share"
        ),
        "avg_recency_days",
        "avg_frequency",
    )


def compute_segment_transitions(
    lines: DataFrame, baseline_date: date = YEAR_BEFORE, as_of: date = AS_OF
) -> DataFrame:
    """Compute RFM segment transitions. Both snapshots share one aggregation and one sort, which avoids a join."""
    in_baseline = F.col("invoice_date") < baseline_date
    orders = (
        filter_customer_sales(lines)
        .groupBy("customer_id", "invoice_no")
        .agg(
            F.max("invoice_date").alias("day"),
            F.sum("revenue").alias("revenue"),
            F.max(F.when(in_baseline, F.col("invoice_date"))).alias("early_day"),
            F.sum(F.when(in_baseline, F.col("revenue"))).alias("early_revenue"),
        )
    )
    measures = []
    for prefix, snapshot_date in (("early_", baseline_date), ("", as_of)):
        measures += [
            F.datediff(F.lit(snapshot_date), F.max(f"{prefix}day")).alias(
                f"{prefix}recency_days"
            ),
            F.count(f"{prefix}day").alias(f"{prefix}frequency"),
            F.sum(f"{prefix}revenue").alias(f"{prefix}monetary"),
        ]
    customers = (
        orders.groupBy("customer_id")
        .agg(*measures)
        .withColumn("customer_key", hash_key("customer_id"))
    )

    baseline_scores = score_sort_keys("early_")
    has_baseline = F.col("early_frequency") > 0
    scored = with_ntiles(
        customers,
        {**baseline_scores, **score_sort_keys()},
        ["customer_key"],
        among=dict.fromkeys(baseline_scores, has_baseline),
    )
    transitions = scored.groupBy(
        F.when(has_baseline, segment(*baseline_scores))
        .otherwise(NO_SEGMENT)
        .alias("from_segment"),
        segment().alias("to_segment"),
    ).agg(
        F.count("*").alias("customers"),
        (total("monetary") - total("early_monetary"))
        .cast(MONEY)
        .alias("later_revenue"),
    )
    share = ratio(
        "customers", F.sum("customers").over(Window.partitionBy("from_segment"))
    )
    return transitions.select(
        "from_segment", "to_segment", "customers", share.alias("share"), "later_revenue"
    )


def find_winback_targets(lines: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Rank at-risk customers by spend. One extra scan finds the top country and product for those customers only."""
    at_risk = rfm_from_staged_lines(lines, as_of).filter(F.col("segment") == AT_RISK)
    ranked = with_row_number(
        at_risk, [F.desc_nulls_last("monetary"), "customer_id"], "priority"
    )

    sold_product_code = F.when(has_type(SALE) & is_product(), F.col("stock_code"))
    purchase_totals = materialize(
        lookup(lines, ranked.select("customer_id"), ["customer_id"], "semi")
        .groupBy("customer_id", "country", sold_product_code.alias("article"))
        .agg(F.count("*").alias("lines"), F.sum("revenue").alias("revenue"))
    )

    def get_top_value(df: DataFrame, value_col: str, weight_col: str) -> DataFrame:
        weighted = df.groupBy("customer_id", value_col).agg(
            total(weight_col).alias("weight")
        )
        return weighted.groupBy("customer_id").agg(
            highest(value_col, F.col("weight")).alias(value_col)
        )

    return (
        ranked.join(
            get_top_value(purchase_totals, "country", "lines"), "customer_id", "left"
        )
        .join(
            get_top_value(
                purchase_totals.dropna(subset="article"), "article", "revenue"
            ),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            "priority",
            "country",
            "recency_days",
            "frequency",
            "monetary",
            "article",
        )
        .withColumnRenamed("article", "favourite_code")
    )


def compute_concentration_curve(lines: DataFrame) -> DataFrame:
    """Rank customers by descending revenue, then id, with running totals from a window distributed across tasks."""
    revenue, one = F.col("revenue"), F.lit(1)
    curve = SplitWindow([], [revenue.desc(), "customer_id"]).with_columns(
        filter_customer_sales(lines)
        .groupBy("customer_id")
        .agg(money_total("revenue").alias("revenue")),
        {
            "place": running_sum(one),
            "cumulative_revenue": running_sum(revenue),
            "all_customers": group_sum(one),
            "all_revenue": group_sum(revenue),
        },
    )
    return curve.select(
        "customer_id",
        "revenue",
        "place",
        F.col("cumulative_revenue").cast(MONEY),
        ratio("place", "all_customers").alias("customer_share"),
        ratio("cumulative_revenue", "all_revenue").alias("revenue_share"),
    )


def build_country_history(lines: DataFrame) -> DataFrame:
    """Return one row per customer and consecutive run of the same country, across all transaction types."""
    customer_countries = lines.select("customer_id", "invoice_ts", "country").dropna()
    runs = value_runs(customer_countries, "customer_id", "invoice_ts", "country")
    return runs.withColumn("is_current", F.col("valid_to").isNull())


def sessionize_orders(lines: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize sales, pre-aggregated by invoice and timestamp. High-volume customers are split across tasks."""
    events = filter_customer_sales(lines).groupBy(
        "customer_id", "invoice_ts", "invoice_no"
    )
    events = events.agg(
        F.count("*").alias("line_count"), F.sum("revenue").alias("revenue")
    )
    window = SplitWindow(["customer_id"], ["invoice_ts", "invoice_no"])
    invoice_ts = F.col("invoice_ts")
    with_previous_ts = materialize(
        window.evaluate(window.cut(events), {"before": previous(invoice_ts)})
    )
    new_session_flag = F.when(invoice_ts <= F.col("before") + F.lit(gap), 0).otherwise(
        1
    )
    sessionized = window.evaluate(
        with_previous_ts, {"session_no": running_sum(new_session_flag)}
    )
    return sessionized.groupBy(
        "customer_id", F.col("session_no").cast("int").alias("session_no")
    ).agg(
        F.min(invoice_ts).alias("started_at"),
        F.max(invoice_ts).alias("ended_at"),
        F.count_distinct("invoice_no").alias("invoices"),
        F.sum("line_count").alias("line_count"),
        money_total("revenue").alias("revenue"),
    )


def rfm_segment_shares(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Each RFM segment's share of customers and of revenue, with its mean recency and frequency.

    The two shares side by side show which few customers the business rests on.
    """
    return compute_segment_shares(
        rfm_from_staged_lines(stage_invoice_lines(spark, data_dir), as_of)
    )


def rfm_segment_migration(
    spark: SparkSession, data_dir: str, baseline_date: date = YEAR_BEFORE
) -> DataFrame:
    """Return the customer count and spend for each RFM segment transition, by default over the last year.

    Customers are scored on lines before `baseline_date` and again on all lines. New customers start from 'None'.
    """
    return compute_segment_transitions(
        stage_invoice_lines(spark, data_dir), baseline_date
    )


def winback_list(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return at-risk customers ranked by descending spend, with their primary country and favourite product.

    They have high frequency and spend but no recent purchases. The list shows whom to contact first and what to offer.
    """
    return find_winback_targets(stage_invoice_lines(spark, data_dir), as_of)


def customer_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's place by sale revenue, with the shares of customers and of revenue up to that place.

    Plotted against each other, the two shares show how much depends on the largest customers.
    """
    return compute_concentration_curve(stage_invoice_lines(spark, data_dir))


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's country history as an SCD Type 2 dimension with no gaps or overlaps.

    A customer who moves keeps a single identity, and each sale can be attributed to the country valid at the time.
    """
    return build_country_history(stage_invoice_lines(spark, data_dir))


def customer_order_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 60
) -> DataFrame:
    """Return each customer's order sessions: runs of consecutive sales at most `gap_minutes` apart.

    An order split across several invoices inflates frequency and understates order value. Sessionizing counts it
    once. Sessions can span midnight, and guests are excluded.
    """
    return sessionize_orders(
        stage_invoice_lines(spark, data_dir), timedelta(minutes=gap_minutes)
    )
