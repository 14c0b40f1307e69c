"""Incrementally update the fact table and the monthly mart from the invoice feed.

The fact table is partitioned by month. A merge rewrites only the affected partitions and records, in the same
commit, which of them had sales changes. The mart refresh uses that metadata, so it can run at any later time.
"""

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.monthly_tables import InvoiceLinesTable
from tallyhouse.sources.published import PublishedFolder
from tallyhouse.sources.scratch import scratch_path, scratch_scope
from tallyhouse.sources.tables import read_raw, read_table
from tallyhouse.warehouse.marts import revenue_per_month, with_growth
from tallyhouse.warehouse.staging import filter_sales, stage

log = logging.getLogger(__name__)

LINES_TABLE = InvoiceLinesTable("lines")
DETAIL_COLUMNS = (
    "stock_code",
    "invoice_date",
    "customer_id",
    "quantity",
    "transaction_type",
    "revenue",
)
MART_NAME = "mart_monthly_revenue"


def read_fact(fact: PublishedFolder) -> DataFrame:
    """Read the current version of the fact table."""
    return LINES_TABLE.read(fact.current()).select(
        "invoice_no", "revision", *DETAIL_COLUMNS
    )


def initialize_fact(fact: PublishedFolder, raw: DataFrame) -> None:
    """Load the raw lines as the fact table's first version, unless a version already exists."""
    with fact.change() as draft:
        if draft.number == 1:
            months = LINES_TABLE.start(
                draft, stage(raw).select("invoice_no", *DETAIL_COLUMNS)
            )
            draft.notes["sales_changed_in"] = dict.fromkeys(months, draft.number)


def merge_feed(fact: PublishedFolder, feed: DataFrame) -> list[str]:
    """Upsert the latest revision of each invoice in the feed, and return the rewritten months."""
    with fact.change() as draft, scratch_scope(fact.spark):
        months, changed = LINES_TABLE.merge(draft, stage(feed))
        draft.notes["sales_changed_in"] |= dict.fromkeys(
            LINES_TABLE.months_of(filter_sales(changed)), draft.number
        )
    log.info("rewrote the months %s", months)
    return months


def refresh_mart(mart: PublishedFolder, fact: PublishedFolder) -> list[str]:
    """Recompute the months whose sales changed since the last refresh, and return those months.

    Growth is recomputed for the whole mart, because a change in one month also affects the next month's growth.
    """
    source = fact.current()
    with mart.change() as draft:
        last_processed = draft.notes.get("fact_version", 0)
        stale_months = sorted(
            month
            for month, version in source.notes["sales_changed_in"].items()
            if version > last_processed
        )
        if stale_months or MART_NAME not in draft.parts:
            monthly_revenue = revenue_per_month(
                filter_sales(LINES_TABLE.read(source, stale_months))
            ).withColumn("revenue", F.zeroifnull("revenue"))
            if MART_NAME in draft.parts:
                unchanged = draft.read(MART_NAME).filter(
                    ~F.col("year_month").isin(stale_months)
                )
                monthly_revenue = monthly_revenue.unionByName(
                    unchanged.select(*monthly_revenue.columns)
                )
            draft.put(MART_NAME, with_growth(monthly_revenue))
            draft.notes["fact_version"] = source.number
    log.info("refreshed the months %s", stale_months)
    return stale_months


def _get_or_create_fact(
    spark: SparkSession, data_dir: str, folder: str
) -> PublishedFolder:
    fact = PublishedFolder(spark, posixpath.join(folder, "fact"))
    initialize_fact(fact, read_raw(spark, data_dir))
    return fact


def fact_merge_invoices(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the feed's new and restated invoices into the fact table, and return all its lines.

    If the fact table does not exist yet, it is initialized from the raw table. Only affected months are rewritten.
    The merge is idempotent, so an interrupted run can safely be rerun.
    """
    fact = _get_or_create_fact(
        spark, data_dir, target or scratch_path(spark, "incremental")
    )
    merge_feed(fact, read_table(spark, data_dir, "invoice_feed"))
    return read_fact(fact)


def monthly_mart_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the feed, recompute the affected months of the mart, and compare it with its previous state.

    Late-arriving and restated invoices change months that were already reported. Each row shows a month's revenue
    before and after the merge, and whether any of its sale lines were deleted or inserted.
    """
    folder = target or scratch_path(spark, "incremental")
    fact = _get_or_create_fact(spark, data_dir, folder)
    mart = PublishedFolder(spark, posixpath.join(folder, "mart"))
    refresh_mart(mart, fact)
    before = (
        mart.current()
        .read(MART_NAME)
        .select("year_month", F.col("revenue").alias("old_revenue"))
    )

    merge_feed(fact, read_table(spark, data_dir, "invoice_feed"))
    refreshed_months = refresh_mart(mart, fact)
    after = mart.current().read(MART_NAME)
    return after.join(before, "year_month", "left").select(
        "year_month",
        F.zeroifnull("old_revenue").alias("old_revenue"),
        "revenue",
        F.col("year_month").isin(refreshed_months).alias("refreshed"),
        "mom_growth_pct",
    )
