"""Revenue trends. Unpartitioned windows here only run on data aggregated to one row per day, month or year."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.functions.money import MONEY, money_total, ratio, total
from tallyhouse.functions.rules import CANCELLATION, SALE, has_type
from tallyhouse.operators.frames import fill_gaps
from tallyhouse.period import CALENDAR_START, WHOLE_YEARS
from tallyhouse.warehouse.marts import cohort_activity
from tallyhouse.warehouse.staging import filter_sales, stage_invoice_lines

GROWTH_COMPONENTS = (
    "acquired",
    "reactivated",
    "expansion",
    "contraction",
    "lapsed",
    "guests",
)


def compute_yearly_return_rates(lines: DataFrame) -> DataFrame:
    """Compute yearly return rates. A cancellation counts in the year it occurs, not the year of the sale."""
    prev_year_window = Window.orderBy("year").rangeBetween(-1, -1)
    return (
        lines.filter(has_type(SALE, CANCELLATION))
        .groupBy(F.year("invoice_date").alias("year"))
        .agg(
            money_total("revenue", has_type(SALE)).alias("sale_revenue"),
            (-money_total("revenue", has_type(CANCELLATION))).alias("returned_revenue"),
        )
        .withColumn("return_rate", ratio("returned_revenue", "sale_revenue"))
        .withColumn("prev_year_rate", F.max("return_rate").over(prev_year_window))
    )


def compute_return_rates_by_measure(lines: DataFrame) -> DataFrame:
    """Compute yearly return rates by orders, units and revenue.

    Published benchmarks count returned orders or units, so they aren't comparable with a revenue-based rate.
    """
    is_sale = has_type(SALE)
    is_return = has_type(CANCELLATION)
    return (
        lines.filter(is_sale | is_return)
        .groupBy(F.year("invoice_date").alias("year"), "transaction_type", "invoice_no")
        .agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
        .groupBy("year")
        .agg(
            F.count_if(is_sale).alias("sale_orders"),
            F.count_if(is_return).alias("cancellations"),
            ratio(F.count_if(is_return), F.count_if(is_sale)).alias("rate_by_orders"),
            ratio(-total("units", is_return), total("units", is_sale)).alias(
                "rate_by_units"
            ),
            ratio(-total("revenue", is_return), total("revenue", is_sale)).alias(
                "rate_by_revenue"
            ),
        )
    )


def compute_year_over_year(lines: DataFrame) -> DataFrame:
    """Compute monthly year-over-year growth. A partial final month is compared with the same days a year earlier."""
    day = F.col("invoice_date")
    last_day = F.col("last_day")
    daily_totals = (
        filter_sales(lines)
        .groupBy(day)
        .agg(total("revenue").alias("revenue"))
        .withColumn("last_day", F.max(day).over(Window.partitionBy()))
    )
    monthly_totals = daily_totals.groupBy(
        dates.month_start(day).alias("month_start")
    ).agg(
        money_total("revenue").alias("revenue"),
        F.bool_or((day == last_day) & (day != F.last_day(day))).alias("is_partial"),
        F.sum(
            F.when(F.dayofmonth(day) <= F.dayofmonth(last_day), F.col("revenue"))
        ).alias("revenue_to_date"),
    )
    prev_year_window = Window.orderBy(
        F.year("month_start") * 12 + F.month("month_start")
    ).rangeBetween(-12, -12)
    prior_revenue = F.when(
        F.col("is_partial"), F.max("revenue_to_date").over(prev_year_window)
    ).otherwise(F.max("revenue").over(prev_year_window))
    yoy = monthly_totals.select(
        dates.year_month("month_start").alias("year_month"),
        "revenue",
        "is_partial",
        prior_revenue.cast(MONEY).alias("prior_revenue"),
    )
    return yoy.withColumn(
        "growth_pct",
        ratio((F.col("revenue") - F.col("prior_revenue")) * 100, "prior_revenue"),
    )


def compute_rolling_metrics(lines: DataFrame) -> DataFrame:
    """Compute rolling revenue and distinct customer counts without exploding each row into 28 windows.

    Each customer contributes +1 on a purchase date and -1 either 28 days later or on their next purchase date,
    whichever comes first. The running sum of these deltas is the exact distinct count.
    """
    day = F.col("invoice_date")
    next_purchase_date = F.lead(day).over(
        Window.partitionBy("customer_id").orderBy(day)
    )
    daily_customer_sales = (
        filter_sales(lines)
        .groupBy("customer_id", day)
        .agg(F.sum("revenue").alias("revenue"))
        .withColumns(
            {
                "exit_day": F.least(next_purchase_date, F.date_add(day, 28)),
                "known": F.isnotnull("customer_id").cast("int"),
            }
        )
    )
    deltas = daily_customer_sales.selectExpr(
        "stack(2, invoice_date, revenue, known, 1, exit_day, NULL, -known, 0) AS (full_date, revenue, change, visit)"
    )
    daily_totals = deltas.groupBy("full_date").agg(
        money_total("revenue").alias("revenue"),
        F.sum("change").alias("change"),
        F.sum("visit").alias("visits"),
    )
    date_window = Window.orderBy("full_date")
    return (
        fill_gaps(daily_totals, "full_date", "day")
        .select(
            "full_date",
            "revenue",
            F.sum("revenue").over(date_window.rowsBetween(-6, 0)).alias("revenue_7d"),
            F.sum("revenue").over(date_window.rowsBetween(-27, 0)).alias("revenue_28d"),
            F.sum("change").over(date_window).alias("customers_28d"),
            F.sum("visits")
            .over(Window.orderBy(F.desc("full_date")))
            .alias("visits_to_come"),
        )
        .filter(F.col("visits_to_come") > 0)
        .drop("visits_to_come")
    )


def decompose_growth(lines: DataFrame) -> DataFrame:
    """Decompose the month-over-month revenue change into `GROWTH_COMPONENTS`.

    Each customer's monthly spend is emitted twice: as that month's spend and as the next month's baseline. Guests
    are treated as one customer. Every step after the first aggregation reuses the partitioning by customer.
    """
    spend = F.col("spend")
    prev_spend = F.col("before")
    stacked_spend = cohort_activity(filter_sales(lines), ["customer_id"]).selectExpr(
        "customer_id",
        "cohort_month",
        "stack(2, month_start, zeroifnull(revenue), NULL, add_months(month_start, 1), NULL, zeroifnull(revenue))"
        " AS (month_start, spend, before)",
    )
    component = (
        F.when(F.col("customer_id").isNull(), "guests")
        .when(F.col("month_start") == F.col("cohort_month"), "acquired")
        .when(prev_spend.isNull(), "reactivated")
        .when(spend.isNull(), "lapsed")
        .when(spend > prev_spend, "expansion")
        .otherwise("contraction")
    )
    monthly_totals = (
        stacked_spend.groupBy("customer_id", "cohort_month", "month_start")
        .agg(F.sum(spend).alias("spend"), F.sum(prev_spend).alias("before"))
        .withColumns(
            {
                "cause": component,
                "change": F.zeroifnull(spend) - F.zeroifnull(prev_spend),
            }
        )
        .groupBy("month_start")
        .agg(
            money_total(prev_spend).alias("prev_month_revenue"),
            *[
                money_total("change", F.col("cause") == name).alias(name)
                for name in GROWTH_COMPONENTS
            ],
            money_total(spend).alias("revenue"),
        )
    )
    # Drop the last row, which is the month after the data ends.
    has_next = F.lead("month_start").over(Window.orderBy("month_start")).isNotNull()
    return (
        monthly_totals.withColumn("has_next", has_next)
        .filter("has_next")
        .drop("has_next")
    )


def compute_seasonal_indices(
    lines: DataFrame, first_day: date = CALENDAR_START, years: int = WHOLE_YEARS
) -> DataFrame:
    """Index each month with sales against its trading year's mean monthly revenue. Years are numbered from 1."""
    if first_day.day != 1:
        raise ValueError("a trading year starts on the first day of a month")
    year_window = Window.partitionBy("trading_year")
    return (
        filter_sales(lines)
        .filter(dates.within_years("invoice_date", first_day, years))
        .groupBy(dates.month_start("invoice_date").alias("month_start"))
        .agg(money_total("revenue").alias("revenue"))
        .select(
            (dates.months_apart(F.lit(first_day), "month_start") / 12 + 1)
            .cast("int")
            .alias("trading_year"),
            dates.year_month("month_start").alias("year_month"),
            dates.month_name("month_start").alias("month_name"),
            "revenue",
        )
        .withColumn(
            "seasonal_index", 12 * ratio("revenue", F.sum("revenue").over(year_window))
        )
        .withColumn(
            "place",
            F.row_number().over(year_window.orderBy(F.desc("revenue"), "year_month")),
        )
    )


def return_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's ratio of cancelled revenue to sales revenue, alongside the previous year's rate.

    Companies measure returns differently, so the company's own history is the baseline.
    """
    return compute_yearly_return_rates(stage_invoice_lines(spark, data_dir))


def return_rate_by_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's return rate by orders, units and revenue.

    A published benchmark is only comparable with a rate calculated on the same basis.
    """
    return compute_return_rates_by_measure(stage_invoice_lines(spark, data_dir))


def year_over_year_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly sales revenue year over year, using month-to-date revenue for a partial final month.

    In a seasonal business, month-over-month growth mostly reflects seasonality; year-over-year growth shows the trend.
    """
    return compute_year_over_year(stage_invoice_lines(spark, data_dir))


def daily_revenue_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales revenue with rolling 7- and 28-day totals and an exact 28-day distinct customer count.

    Whole-week windows smooth out day-of-week effects. Days without sales are filled in, so each window spans the
    stated number of calendar days.
    """
    return compute_rolling_metrics(stage_invoice_lines(spark, data_dir))


def revenue_growth_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the month-over-month change in sales revenue by customer activity.

    The six components are acquired, reactivated, expansion, contraction, lapsed and guests. Added to the previous
    calendar month's revenue, they reconcile to the current month's revenue to the cent.
    """
    return decompose_growth(stage_invoice_lines(spark, data_dir))


def revenue_seasonality(
    spark: SparkSession,
    data_dir: str,
    first_day: date = CALENDAR_START,
    years: int = WHOLE_YEARS,
) -> DataFrame:
    """Return each month's sales revenue indexed to its trading year's monthly mean, with its rank in that year.

    Peaks and troughs that recur every year indicate seasonality to plan stock and promotions around.
    """
    return compute_seasonal_indices(
        stage_invoice_lines(spark, data_dir), first_day, years
    )
