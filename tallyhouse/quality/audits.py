"""Pre-build audits of the raw lines for missing values, duplicates, unmatched keys and outliers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import epoch_seconds
from tallyhouse.functions.text import placeholder_to_null
from tallyhouse.legacy.dimensions import CUSTOMER_NATURAL_KEY
from tallyhouse.legacy.lines import clean_without_dedup, distinct_lines
from tallyhouse.operators.frames import fill_gaps, union_all
from tallyhouse.operators.grouped import highest, lower_median
from tallyhouse.operators.joins import lookup
from tallyhouse.period import CALENDAR_END, CALENDAR_START
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import (
    SOURCE_COLUMNS,
    read_raw,
    read_table,
    read_yearly_sheets,
)
from tallyhouse.warehouse.staging import filter_product_sales, stage_invoice_lines

# Each day is compared with the same weekday over this many weeks before and after it.
BASELINE_WEEKS = 4
# A day is anomalous if its line count is above or below the baseline median by more than this factor.
VOLUME_ANOMALY_FACTOR = 4


def profile(raw: DataFrame) -> DataFrame:
    """Compute each sheet's row count, time range and null count per source column in a single pass."""
    null_count_entries = [
        expr
        for name in SOURCE_COLUMNS
        for expr in (F.lit(name), F.count_if(F.isnull(name)))
    ]
    sheet_stats = raw.groupBy("source_sheet").agg(
        F.count("*").alias("row_count"),
        F.create_map(*null_count_entries).alias("nulls"),
        F.min("invoicedate").alias("first_time"),
        F.max("invoicedate").alias("last_time"),
    )
    return sheet_stats.select(
        "*", F.explode("nulls").alias("column_name", "null_count")
    ).select(
        "source_sheet",
        "column_name",
        "row_count",
        "null_count",
        "first_time",
        "last_time",
    )


def find_duplicate_lines(raw: DataFrame) -> DataFrame:
    """Return the source lines that have exact duplicates, with their number of `copies` and `sheets`.

    A workbook has few sheets, so `collect_set` is cheap and avoids the second shuffle of a distinct count.
    """
    line_counts = raw.groupBy(*SOURCE_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.size(F.collect_set("source_sheet")).cast("bigint").alias("sheets"),
    )
    return line_counts.filter(F.col("copies") > 1)


def find_overlapping_invoices(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return the invoices present in both sheets. Aggregating their union avoids join fan-out on duplicate lines."""
    in_first = F.col("in_first")
    tagged_lines = first.withColumn("in_first", F.lit(True)).unionByName(
        second.withColumn("in_first", F.lit(False))
    )
    line_counts = tagged_lines.groupBy(*SOURCE_COLUMNS).agg(
        F.count_if(in_first).alias("first"), F.count_if(~in_first).alias("second")
    )
    return (
        line_counts.groupBy("invoice")
        .agg(
            F.sum("first").alias("first_lines"),
            F.sum("second").alias("second_lines"),
            F.sum(F.least("first", "second")).alias("shared_lines"),
        )
        .filter(F.least("first_lines", "second_lines") > 0)
        .withColumn(
            "identical",
            F.col("shared_lines") == F.greatest("first_lines", "second_lines"),
        )
    )


def find_grain_violations(raw: DataFrame) -> DataFrame:
    """Return the (invoice, stock code) pairs with multiple rows, flagged `conflicting` if the rows differ."""
    return (
        distinct_lines(raw.filter(F.col("stockcode").isNotNull()))
        .groupBy("invoice", "stockcode")
        .agg(F.sum("copies").alias("line_count"), F.count("*").alias("distinct_lines"))
        .filter(F.col("line_count") > 1)
        .withColumn("conflicting", F.col("distinct_lines") > 1)
    )


def find_unmatched_values(
    raw: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
) -> DataFrame:
    """Return unmatched products, customers and dates. Aggregating by key before the anti joins avoids hot-key skew."""
    lines = clean_without_dedup(raw).withColumn(
        "day", F.col("invoice_date").cast("date")
    )
    usage_aggs = [
        F.count("*").alias("line_count"),
        F.min("invoice_date").alias("first_seen"),
        F.max("invoice_date").alias("last_seen"),
    ]

    def aggregate_usage(*key: str) -> DataFrame:
        return (
            lines.dropna(subset=list(key))
            .groupBy(*key)
            .agg(F.concat_ws("|", *key).alias("missing_value"), *usage_aggs)
        )

    unmatched_by_dimension = {
        "product": aggregate_usage("stock_code").join(products, "stock_code", "anti"),
        "customer": aggregate_usage(*CUSTOMER_NATURAL_KEY).join(
            customers, list(CUSTOMER_NATURAL_KEY), "anti"
        ),
        "date": aggregate_usage("day").filter(
            ~F.col("day").between(first_day, last_day)
        ),
    }
    return union_all(
        df.select(
            F.lit(dimension).alias("dimension"),
            "missing_value",
            "line_count",
            "first_seen",
            "last_seen",
        )
        for dimension, df in unmatched_by_dimension.items()
    )


def find_conflicting_descriptions(lines: DataFrame) -> DataFrame:
    """The stock codes with two or more real descriptions. Ties go to the smallest text."""
    description_counts = (
        lines.filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code", "description")
        .agg(F.count("*").alias("lines"), F.max("invoice_ts").alias("last_used"))
    )
    is_valid = placeholder_to_null(F.col("description")).isNotNull()
    valid_line_count = F.when(is_valid, F.col("lines"))
    return (
        description_counts.groupBy("stock_code")
        .agg(
            F.count_if(is_valid).alias("variants"),
            F.sum(valid_line_count).alias("line_count"),
            highest("description", F.col("lines"), is_valid).alias("top_description"),
            F.max(valid_line_count).alias("top_lines"),
            highest("description", epoch_seconds("last_used"), is_valid).alias(
                "latest_description"
            ),
        )
        .filter(F.col("variants") > 1)
    )


def _exceeds_ratio(left: Column, right: Column, factor: int) -> Column:
    return F.greatest(left, right) > F.least(left, right) * factor


def find_price_outliers(
    lines: DataFrame, factor: int = 5, min_lines: int = 10
) -> DataFrame:
    """Return sales priced over `factor` times above or below the product's median of at least `min_lines` prices."""
    priced_sales = filter_product_sales(lines).filter(F.col("unit_price") > 0)
    priced_sales = priced_sales.select(
        "invoice_no", "stock_code", "invoice_ts", "unit_price"
    )
    medians = lower_median(priced_sales, "stock_code", "unit_price").filter(
        F.col("rows") >= min_lines
    )
    median_prices = materialize(
        medians.select("stock_code", F.col("median").alias("median_price"))
    )
    return (
        lookup(priced_sales, median_prices, ["stock_code"], "inner")
        .filter(_exceeds_ratio(F.col("unit_price"), F.col("median_price"), factor))
        .select(*priced_sales.columns, "median_price")
    )


def _median(values: Column) -> Column:
    sorted_values = F.sort_array(values)
    size = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2


def daily_volumes(
    raw: DataFrame, first_day: date = CALENDAR_START, last_day: date = CALENDAR_END
) -> DataFrame:
    """Compare each day's total and distinct line counts with the baseline for its weekday.

    Covers the first through the last day with data in the period. The windows process only one row per day.
    """
    day = F.col("invoicedate").cast("date")
    daily_counts = (
        distinct_lines(raw.filter(day.between(first_day, last_day)))
        .groupBy(day.alias("full_date"))
        .agg(F.sum("copies").alias("line_count"), F.count("*").alias("distinct_lines"))
    )
    line_count = F.col("line_count")
    distinct_count = F.col("distinct_lines")
    baseline = F.col("usual_lines")
    weekday_window = Window.partitionBy(F.weekday("full_date")).orderBy("full_date")
    preceding = weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    following = weekday_window.rowsBetween(1, BASELINE_WEEKS)
    month_day_window = Window.partitionBy(
        F.month("full_date"), F.dayofmonth("full_date")
    )
    finding = (
        F.when(
            (F.max(line_count).over(month_day_window) == 0)
            & (F.count("*").over(month_day_window) > 1),
            "closed",
        )
        .when((line_count == 0) & (baseline > 0), "missing")
        .when((line_count > 0) & (2 * line_count >= 3 * distinct_count), "doubled")
        .when(distinct_count * VOLUME_ANOMALY_FACTOR < baseline, "low")
        .when(distinct_count > baseline * VOLUME_ANOMALY_FACTOR, "high")
    )
    return (
        fill_gaps(daily_counts, "full_date", "day")
        .withColumn(
            "usual_lines",
            F.concat(
                F.collect_list(distinct_count).over(preceding),
                F.collect_list(distinct_count).over(following),
            ),
        )
        .withColumn("usual_lines", _median(baseline))
        .withColumn("finding", finding)
    )


def raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, null counts per column and time range of each sheet in the raw table.

    Check this first after ingestion: it reveals truncated sheets and empty columns.
    """
    return profile(read_raw(spark, data_dir))


def duplicate_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate raw lines, with how often and in how many sheets each occurs.

    This shows what deduplication under the legacy rules removes. Duplicates across two sheets suggest that the sheets
    overlap; duplicates within one sheet may be a double entry or a legitimate second line.
    """
    return find_duplicate_lines(read_raw(spark, data_dir))


def sheet_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the invoices present in both yearly sheets and whether their lines match.

    A union of the sheets double-counts these invoices. If their lines differ, neither copy can simply be dropped.
    """
    return find_overlapping_invoices(*read_yearly_sheets(spark, data_dir).values())


def check_unique_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the (invoice, stock code) pairs with multiple lines, and whether they conflict or are exact duplicates.

    Lines have no ID. Any row in the result means that the pair cannot serve as a unique key.
    """
    return find_grain_violations(read_raw(spark, data_dir))


def check_relationships(
    spark: SparkSession,
    data_dir: str,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
) -> DataFrame:
    """Report the products, customers and dates in the raw lines that are missing from the registers or the calendar.

    Each value includes its line count and date range, so that the dimension maintainers can follow up.
    """
    reference_tables = [
        read_table(spark, data_dir, name)
        for name in ("product_register", "customer_register")
    ]
    return find_unmatched_values(
        read_raw(spark, data_dir), *reference_tables, first_day, last_day
    )


def description_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stock codes with multiple descriptions, along with the most frequent and the latest one.

    The product dimension uses the most frequent. If the latest differs, the product may have been renamed.
    """
    return find_conflicting_descriptions(stage_invoice_lines(spark, data_dir))


def price_outlier_lines(
    spark: SparkSession, data_dir: str, factor: int = 5, min_lines: int = 10
) -> DataFrame:
    """Report the sale lines priced more than `factor` times above or below their product's exact median price.

    Most are misplaced decimal points, and a single one can distort a month's revenue.
    """
    return find_price_outliers(stage_invoice_lines(spark, data_dir), factor, min_lines)


def daily_load_audit(
    spark: SparkSession,
    data_dir: str,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
) -> DataFrame:
    """Report raw row counts per trading day, flagging days that look missing, doubled, or unusually low or high.

    Row-level tests still pass when a whole day's data is lost or loaded twice. A day is doubled if at least a third
    of its rows are duplicates. A date covered in two or more years and empty in all of them is closed, not missing.
    Lines outside the period are reported by `check_relationships` instead.
    """
    return daily_volumes(read_raw(spark, data_dir), first_day, last_day)
