"""Reports and data quality tests on the published integer-keyed star schema, stored in a folder or a database.

Unlike the `legacy_*` reports, which read the raw table, these use only loaded data: lines that failed schema
validation are excluded, and customers are identified by `customer_key`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.keys import UNKNOWN_CUSTOMER_NUMBER
from tallyhouse.legacy import reports
from tallyhouse.legacy.schema import STAR
from tallyhouse.legacy.star import resolve_star_target, with_dates
from tallyhouse.plans.star_reload import build_scratch_star
from tallyhouse.quality.checks import Models, run_tests
from tallyhouse.quality.suites import constraint_tests
from tallyhouse.warehouse import marts
from tallyhouse.warehouse.staging import filter_sales


def sales_with_dates(star: Models) -> DataFrame:
    """Return the fact table's sale lines with `invoice_date` from the date dimension."""
    return with_dates(filter_sales(star["fact_sales"]), star)


def _customer_sales(star: Models) -> DataFrame:
    return sales_with_dates(star).filter(
        F.col("customer_key") != UNKNOWN_CUSTOMER_NUMBER
    )


def _read_or_build_star(
    spark: SparkSession, data_dir: str, target: str | None
) -> Models:
    """Read the star schema published to `target`, or build one in an isolated scratch folder if no target is given."""
    return (
        resolve_star_target(spark, target).read()
        if target
        else build_scratch_star(spark, data_dir)
    )


def star_monthly_growth(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute monthly sales revenue and growth from the published fact table and date dimension."""
    return marts.monthly_growth(
        sales_with_dates(_read_or_build_star(spark, data_dir, target))
    )


def star_rfm_segments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute customer count and revenue per RFM segment from the star schema. Ties are broken by customer key."""
    sale_lines = _customer_sales(_read_or_build_star(spark, data_dir, target))
    return reports.aggregate_by_segment(reports.segment_by_customer_key(sale_lines))


def star_cohort_retention(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute the monthly retention rate of each first-purchase cohort from the published star schema."""
    return marts.cohort_retention(
        _customer_sales(_read_or_build_star(spark, data_dir, target)), ["customer_key"]
    )


def star_tests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Test the published star schema's primary key, natural key, foreign key and not-null constraints.

    A database enforces these on load; a folder of Parquet files doesn't.
    """
    return run_tests(
        constraint_tests(STAR), _read_or_build_star(spark, data_dir, target)
    )
