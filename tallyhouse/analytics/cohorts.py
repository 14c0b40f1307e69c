"""Cohort retention and repeat purchase analysis. Guests can't be tracked and are excluded.

Lines are aggregated to one row per customer and month, or day, before any window function, so window partition
sizes are bounded by the date range.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.functions.money import money_total, ratio, total
from tallyhouse.operators.frames import fill_gaps
from tallyhouse.operators.grouped import top_n_per_group
from tallyhouse.warehouse.marts import cohort_activity
from tallyhouse.warehouse.staging import filter_customer_sales, stage_invoice_lines

CONVERSION_WINDOWS = (7, 30, 90)


def _customer_activity(lines: DataFrame) -> DataFrame:
    return cohort_activity(filter_customer_sales(lines), ["customer_id"])


def build_cohort_grid(activity: DataFrame, *segment_cols: str) -> DataFrame:
    """Return cohort size, active customers and revenue for every cohort and age, up to the last month with a sale.

    `activity` is the output of `cohort_activity`. `segment_cols` split the cohorts and must be constant per customer.
    """
    age_window = Window.partitionBy("cohort_month", *segment_cols).orderBy(
        "month_number"
    )
    last_month = F.max(F.add_months("cohort_month", F.col("month_number"))).over(
        Window.partitionBy()
    )
    fill_until = F.coalesce(
        F.lead("month_number").over(age_window) - 1,
        dates.months_apart("cohort_month", "last_month"),
    )
    is_gap_month = F.col("age") > F.col("month_number")
    return (
        activity.groupBy("cohort_month", *segment_cols, "month_number")
        .agg(F.count("*").alias("active"), money_total("revenue").alias("revenue"))
        .withColumn("last_month", last_month)
        .withColumns(
            {"until": fill_until, "cohort_size": F.first("active").over(age_window)}
        )
        .withColumn("age", F.explode(F.sequence("month_number", "until")))
        .select(
            "cohort_month",
            *segment_cols,
            F.col("age").alias("month_number"),
            "cohort_size",
            *[
                F.when(is_gap_month, 0).otherwise(F.col(name)).alias(name)
                for name in ("active", "revenue")
            ],
        )
    )


def _pool_cohorts(activity: DataFrame, *segment_cols: str) -> DataFrame:
    return (
        build_cohort_grid(activity, *segment_cols)
        .groupBy(*segment_cols, "month_number")
        .agg(
            F.count("*").alias("cohorts"),
            F.sum("cohort_size").alias("eligible_customers"),
            F.sum("active").alias("active_customers"),
        )
        .withColumn("retention", ratio("active_customers", "eligible_customers"))
    )


def compute_pooled_retention(lines: DataFrame) -> DataFrame:
    """Compute retention by age in months: active customers divided by customers whose cohort has reached that age."""
    return _pool_cohorts(_customer_activity(lines))


def compute_early_repeat_retention(lines: DataFrame) -> DataFrame:
    """Compute pooled retention from month 2 onward, split by whether the customer purchased in month 1."""
    returned_early = F.bool_or(F.col("month_number") == 1).over(
        Window.partitionBy("customer_id")
    )
    curves = _pool_cohorts(
        _customer_activity(lines).withColumn("returned_early", returned_early),
        "returned_early",
    )
    return curves.filter(F.col("month_number") > 1)


def cumulative_revenue(lines: DataFrame) -> DataFrame:
    """Compute cumulative revenue for every cohort and age. Months without sales contribute 0."""
    age_window = Window.partitionBy("cohort_month").orderBy("month_number")
    return (
        build_cohort_grid(_customer_activity(lines))
        .drop("active")
        .withColumn("cumulative_revenue", F.sum("revenue").over(age_window))
        .withColumn("revenue_per_customer", ratio("cumulative_revenue", "cohort_size"))
    )


def summarize_second_purchases(lines: DataFrame) -> DataFrame:
    """Summarize days to second purchase per cohort. The median uses a histogram to avoid sorting customers."""
    sale_days = (
        filter_customer_sales(lines).select("customer_id", "invoice_date").distinct()
    )
    gap_days = F.col("gap")
    histogram = (
        top_n_per_group(sale_days, ["customer_id"], ["invoice_date"], 2)
        .groupBy("customer_id")
        .agg(
            F.min("invoice_date").alias("first_day"),
            F.max("invoice_date").alias("second_day"),
        )
        .groupBy(
            dates.month_start("first_day").alias("cohort_month"),
            F.nullifzero(dates.days_apart("first_day", "second_day")).alias("gap"),
        )
        .count()
    )
    cohort_window = Window.partitionBy("cohort_month")
    repeat_count = F.sum(F.when(gap_days.isNotNull(), F.col("count")))
    return (
        histogram.withColumn(
            "past_middle",
            repeat_count.over(cohort_window.orderBy(gap_days)) * 2
            >= repeat_count.over(cohort_window),
        )
        .groupBy("cohort_month")
        .agg(
            total("count").alias("customers"),
            total("count", gap_days.isNotNull()).alias("returned"),
            *[
                total("count", gap_days <= days).alias(f"within_{days}")
                for days in CONVERSION_WINDOWS
            ],
            F.min(F.when(F.col("past_middle"), gap_days)).alias("median_days"),
        )
    )


def compute_monthly_customer_flows(lines: DataFrame) -> DataFrame:
    """Count customers by lifecycle status from the first to the last active month, including empty months."""
    age = F.col("month_number")
    months_since_previous = age - F.lag(age).over(
        Window.partitionBy("customer_id").orderBy(age)
    )
    monthly_counts = (
        _customer_activity(lines)
        .withColumn("months_away", months_since_previous)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("active"),
            F.count_if(age == 0).alias("acquired"),
            F.count_if(F.col("months_away") == 1).alias("retained"),
            F.count_if(F.col("months_away") > 1).alias("reactivated"),
        )
    )
    previous_active = F.lag("active", default=0).over(Window.orderBy("month_start"))
    return fill_gaps(monthly_counts, "month_start", "month").withColumn(
        "lapsed", previous_active - F.col("retained")
    )


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a pooled retention curve weighted by cohort size. Each age includes only cohorts that have reached it.

    The first cohort includes customers acquired before the data starts, so its own curve overstates retention.
    """
    return compute_pooled_retention(stage_invoice_lines(spark, data_dir))


def retention_by_early_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare later retention of customers who did and didn't buy again in the month after their first purchase.

    The gap between the two curves is an upper bound on the uplift from a second-purchase campaign.
    """
    return compute_early_repeat_retention(stage_invoice_lines(spark, data_dir))


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's monthly revenue and its cumulative revenue per acquired customer.

    Compare with customer acquisition cost to find a cohort's payback period.
    """
    return cumulative_revenue(stage_invoice_lines(spark, data_dir))


def second_purchase_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many new customers in each cohort buy again on a later day, and how soon.

    Useful for timing reminders. Recent cohorts have had less time to convert; there is no adjustment for censoring.
    """
    return summarize_second_purchases(stage_invoice_lines(spark, data_dir))


def customer_monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count acquired, retained and reactivated customers per month, plus those who lapsed since the previous month.

    A stable active customer count can hide high churn that is offset by new and reactivated customers.
    """
    return compute_monthly_customer_flows(stage_invoice_lines(spark, data_dir))
