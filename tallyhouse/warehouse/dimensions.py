"""The date dimension and the hash-keyed product and customer dimensions."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import dates
from tallyhouse.functions.keys import UNKNOWN_COUNTRY, UNKNOWN_CUSTOMER, hash_key
from tallyhouse.operators.frames import single_row_df
from tallyhouse.operators.grouped import most_frequent
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize
from tallyhouse.warehouse.staging import stage_invoice_lines

# Each dimension's natural key and label columns.
PRODUCT_DESCRIPTION_COLUMNS = ("stock_code", "description")
CUSTOMER_COUNTRY_COLUMNS = ("customer_id", "country")


def _build_calendar(bounds: DataFrame) -> DataFrame:
    day = F.col("full_date")
    return bounds.select(
        F.explode(F.sequence("first_day", "last_day")).alias("full_date")
    ).select(
        dates.date_key(day).alias("date_key"),
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        dates.month_name(day).alias("month_name"),
        F.dayofmonth(day).alias("day_of_month"),
        dates.iso_weekday(day).alias("day_of_week"),
        dates.day_name(day).alias("day_name"),
        (dates.iso_weekday(day) >= 6).alias("is_weekend"),
        F.weekofyear(day).alias("week_of_year"),
    )


def calendar_between(spark: SparkSession, first_day: date, last_day: date) -> DataFrame:
    """Build a calendar with one row per day from `first_day` to `last_day`, inclusive."""
    if last_day < first_day:
        raise ValueError(
            f"the calendar ends on {last_day}, before it starts on {first_day}"
        )
    return _build_calendar(single_row_df(spark, first_day=first_day, last_day=last_day))


def calendar_of(lines: DataFrame) -> DataFrame:
    """Build a calendar from the earliest to the latest invoice date, including days with no lines."""
    day = F.col("invoice_date").cast("date")
    return _build_calendar(
        lines.agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
    )


def materialize_label_counts(
    product_lines: DataFrame, customer_lines: DataFrame, weight_col: str | None = None
) -> list[DataFrame]:
    """Materialize two tables of line counts: by stock code and description, and by customer and country."""

    def count_labels(df: DataFrame, group_cols: tuple[str, str]) -> DataFrame:
        return materialize(
            df.groupBy(*group_cols).agg(F.sum(weight_col or F.lit(1)).alias("count"))
        )

    tasks = {
        "wordings": partial(count_labels, product_lines, PRODUCT_DESCRIPTION_COLUMNS),
        "countries": partial(count_labels, customer_lines, CUSTOMER_COUNTRY_COLUMNS),
    }
    return list(run_concurrently(product_lines.sparkSession, tasks).values())


def product_dimension(
    lines: DataFrame, weight_col: str | None = None, tallied: bool = False
) -> DataFrame:
    """Build one row per stock code in the staged lines with its most frequent description, counting null as a value.

    As in `customer_dimension`, `lines` may be pre-aggregated, with line counts in `weight_col`. Set `tallied` if each
    (key, label) pair appears only once, as in the output of `materialize_label_counts`.
    """
    products = most_frequent(
        lines.filter(F.col("stock_code").isNotNull()),
        *PRODUCT_DESCRIPTION_COLUMNS,
        weight=weight_col,
        tallied=tallied,
    )
    return products.select(
        hash_key("stock_code").alias("product_key"), "stock_code", "description"
    )


def most_frequent_countries(
    lines: DataFrame, weight_col: str | None = None, tallied: bool = False
) -> DataFrame:
    """Return each customer's most frequent country across all transaction types."""
    return most_frequent(
        lines.filter(F.col("customer_id").isNotNull()),
        *CUSTOMER_COUNTRY_COLUMNS,
        weight=weight_col,
        tallied=tallied,
    )


def customer_dimension(
    lines: DataFrame, weight_col: str | None = None, tallied: bool = False
) -> DataFrame:
    """Build one row per customer in the staged lines, plus the unknown member even if there are no guests."""
    known_customers = most_frequent_countries(lines, weight_col, tallied).select(
        hash_key("customer_id").alias("customer_key"), "*"
    )
    return known_customers.unionByName(
        single_row_df(
            lines.sparkSession,
            customer_key=UNKNOWN_CUSTOMER,
            customer_id=None,
            country=UNKNOWN_COUNTRY,
        )
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for the data's full date range, with English names and ISO weekdays and weeks.

    Days with no transactions are included so that reports can show them as gaps.
    """
    return calendar_of(stage_invoice_lines(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension: one row per raw stock code, with a hash key and its most frequent description.

    The key depends only on the stock code, so it is stable across rebuilds. Descriptions vary between lines; ties are
    broken in ascending order, nulls first.
    """
    return product_dimension(stage_invoice_lines(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: one row per customer with a stable hash key and country, plus the unknown member.

    The country is the most frequent one on the customer's lines. All guests map to the unknown member, which keeps
    their revenue in every total without a null key.
    """
    return customer_dimension(stage_invoice_lines(spark, data_dir))
