"""Incrementally updated, versioned form of the hash-keyed warehouse. All eight tables are published atomically.

The raw lines, the fact table, the wide mart and three intermediate aggregates are partitioned by month. The dimensions
and the small marts are derived from those aggregates alone, so an update only reads and writes lines in affected months.
"""

import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.functions.keys import customer_hash_key
from tallyhouse.functions.money import total
from tallyhouse.operators.filters import BloomFilter
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.partitions import limit_split_size, spread
from tallyhouse.period import AS_OF, CALENDAR_END, CALENDAR_START
from tallyhouse.plans.monthly_tables import InvoiceLinesTable, MonthlyTable
from tallyhouse.plans.warehouse import TABLES, read_tables, summarize
from tallyhouse.quality.checks import Models
from tallyhouse.session import run_concurrently
from tallyhouse.sources.published import DraftVersion, PublishedFolder, Version
from tallyhouse.sources.scratch import scratch_path, scratch_scope
from tallyhouse.sources.tables import read_raw, read_table
from tallyhouse.warehouse import dimensions, marts
from tallyhouse.warehouse.facts import CLUSTER_COLUMNS, sales_fact
from tallyhouse.warehouse.staging import filter_sales, stage

log = logging.getLogger(__name__)

RAW_TABLE = InvoiceLinesTable(
    "invoice_lines", "invoicedate", rebalanced=False, invoice="invoice"
)
FACT_TABLE = MonthlyTable("fct_sales", sort_by=CLUSTER_COLUMNS, rebalanced=False)
WIDE_SALES_TABLE = MonthlyTable("mart_sales", rebalanced=False)
# Intermediate aggregates: line counts by stock code and description and by customer and country, and revenue per order.
DESCRIPTION_COUNTS_TABLE = MonthlyTable("wordings", rebalanced=False)
COUNTRY_COUNTS_TABLE = MonthlyTable("countries")
ORDERS_TABLE = MonthlyTable("orders", rebalanced=False)


def read_version_tables(version: Version) -> dict[str, DataFrame]:
    """Read the eight warehouse tables at the given version."""
    monthly_tables = {table.name: table for table in (FACT_TABLE, WIDE_SALES_TABLE)}
    return {
        name: (
            monthly_tables[name].read(version)
            if name in monthly_tables
            else version.read(name)
        )
        for name in TABLES
    }


def read_stored_tables(spark: SparkSession, folder: str) -> Models:
    """Read the eight tables from a versioned or unversioned warehouse folder, without reading the raw lines."""
    version = PublishedFolder(spark, folder).current()
    return (
        read_version_tables(version) if version.number else read_tables(spark, folder)
    )


def _monthly_aggregates(lines: DataFrame) -> dict[MonthlyTable, DataFrame]:
    """Compute the intermediate aggregates. Each month depends only on its own staged lines."""
    month = month_start("invoice_date")
    orders = filter_sales(lines).groupBy("customer_id", "invoice_no", month)
    orders = orders.agg(
        F.max("invoice_date").alias("invoice_date"), F.sum("revenue").alias("revenue")
    )
    return {
        DESCRIPTION_COUNTS_TABLE: lines.groupBy(
            "stock_code", "description", month.alias("invoice_date")
        ).count(),
        COUNTRY_COUNTS_TABLE: lines.groupBy(
            "customer_id", "country", month.alias("invoice_date")
        ).count(),
        ORDERS_TABLE: orders.select(
            customer_hash_key().alias("customer_key"),
            "invoice_no",
            "invoice_date",
            "revenue",
        ),
    }


def _months_with_dimension_changes(before: Version, after: Version) -> set[str]:
    """Return the months with lines whose product description or customer country changed between the versions."""
    months = set()
    for name, counts_table, join_key in (
        ("dim_product", DESCRIPTION_COUNTS_TABLE, "stock_code"),
        ("dim_customer", COUNTRY_COUNTS_TABLE, "customer_id"),
    ):
        if before.parts.get(name, after.parts[name]) != after.parts[name]:
            changed_rows = after.read(name).subtract(before.read(name))
            months.update(
                counts_table.months_of(
                    counts_table.read(after).join(changed_rows, join_key, "semi")
                )
            )
    return months


@dataclass(frozen=True)
class VersionedWarehouse:
    """The `Warehouse` tables and their raw lines, published as versions in `folder`."""

    folder: PublishedFolder
    first_day: date = CALENDAR_START
    last_day: date = CALENDAR_END
    as_of: date = AS_OF

    def start(self, raw: DataFrame) -> None:
        """Build the initial version from the raw lines if no version exists yet."""
        with self.folder.change() as draft, scratch_scope(draft.spark):
            if draft.number == 1:
                draft.put(
                    "dim_date",
                    dimensions.calendar_between(
                        draft.spark, self.first_day, self.last_day
                    ),
                )
                with limit_split_size(draft.spark):
                    months = RAW_TABLE.start(draft, raw)
                self.derive(draft, months)

    def apply_feed(self, feed: DataFrame) -> None:
        """Upsert the highest revision of each invoice in the feed. Reapplying a feed is a no-op."""
        with self.folder.change() as draft, scratch_scope(draft.spark):
            with limit_split_size(draft.spark):
                months, _ = RAW_TABLE.merge(
                    draft, feed.withColumn("source_sheet", F.lit("feed"))
                )
            log.info("the feed changes the months %s", months)
            if months:
                self.derive(draft, months)

    def derive(
        self,
        draft: DraftVersion,
        months: Collection[str],
        unaffected: Iterable[str] = (),
    ) -> None:
        """Refresh the derived tables, except those in `unaffected`, after the draft's raw lines changed in `months`."""

        def write_affected(writers: dict) -> None:
            run_concurrently(
                draft.spark,
                {name: writers[name] for name in writers.keys() - unaffected},
            )

        lines = stage(RAW_TABLE.read(draft, months))
        with limit_split_size(draft.spark):
            write_affected(
                {
                    FACT_TABLE.name: partial(
                        FACT_TABLE.put, draft, sales_fact(lines), months
                    )
                }
            )
        aggregates = _monthly_aggregates(lines)
        write_affected(
            {
                table.name: partial(table.put, draft, df, months)
                for table, df in aggregates.items()
            }
        )

        description_counts, country_counts = dimensions.materialize_label_counts(
            DESCRIPTION_COUNTS_TABLE.read(draft),
            COUNTRY_COUNTS_TABLE.read(draft),
            "count",
        )
        orders = ORDERS_TABLE.read(draft)
        full_refresh_builders = {
            "dim_product": lambda: dimensions.product_dimension(
                description_counts, "count", tallied=True
            ),
            "dim_customer": lambda: dimensions.customer_dimension(
                country_counts, "count", tallied=True
            ),
            "mart_monthly_revenue": lambda: marts.monthly_growth(orders),
            "mart_rfm": lambda: marts.rfm_by_customer_key(orders, self.as_of),
            "mart_cohort_retention": lambda: marts.retention_by_customer_key(orders),
        }
        write_affected(
            {
                name: lambda name=name: draft.put(name, full_refresh_builders[name]())
                for name in full_refresh_builders
            }
        )

        stale_months = sorted(
            {*months, *_months_with_dimension_changes(self.folder.current(), draft)}
        )
        dimension_tables = map(draft.read, ("dim_date", "dim_product", "dim_customer"))
        wide_sales = marts.wide_sales(
            stage(RAW_TABLE.read(draft, stale_months)),
            *dimension_tables,
            description_counts,
            country_counts
        )
        with limit_split_size(draft.spark):
            WIDE_SALES_TABLE.put(draft, wide_sales, stale_months)


def _rewritten_rows(version: Version, other: Version, model: str) -> list[DataFrame]:
    """Read the model's partitions that are not shared with `other`. Return a list of zero or one DataFrames."""
    model_parts = [name for name in version.parts if name.partition("/")[0] == model]
    rewritten_parts = [
        name for name in model_parts if version.parts[name] != other.parts.get(name)
    ]
    return [version.read(*rewritten_parts)] if rewritten_parts else []


def _filter_changed_invoices(df: DataFrame) -> DataFrame:
    """Filter out unchanged invoices: those whose row counts and 64-bit row hashes, signed by `surplus`, sum to zero."""
    columns = df.drop("surplus").columns
    sign = F.col("surplus")
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(19,0)")
    invoice_deltas = df.groupBy("invoice_no").agg(
        F.sum(sign).alias("lines"), F.sum(sign * row_hash).alias("hashes")
    )
    changed_filter = BloomFilter(
        invoice_deltas.filter("lines != 0 OR hashes != 0").select("invoice_no")
    )
    return spread(changed_filter.narrow(df), "invoice_no")


def count_row_changes(before: Version, after: Version) -> DataFrame:
    """Count `rows_added` and `rows_removed` per `model`, including duplicates. Only compares rewritten partitions."""
    change_counts = []
    for model in TABLES:
        signed_dfs = [
            df.withColumn("surplus", F.lit(-1))
            for df in _rewritten_rows(before, after, model)
        ]
        signed_dfs += [
            df.withColumn("surplus", F.lit(1))
            for df in _rewritten_rows(after, before, model)
        ]
        df = (
            union_all(signed_dfs)
            if signed_dfs
            else after.spark.range(0).toDF("surplus")
        )
        if "invoice_no" in df.columns:
            df = _filter_changed_invoices(df)
        delta = F.col("surplus")
        change_counts.append(
            df.groupBy(*df.drop("surplus").columns)
            .agg(F.sum(delta).alias("surplus"))
            .agg(
                F.lit(model).alias("model"),
                total(delta, delta > 0).alias("rows_added"),
                total(-delta, delta < 0).alias("rows_removed"),
            )
        )
    return union_all(change_counts)


def compare_model_sizes(before: Version, after: Version) -> DataFrame:
    """Return `rows_before`, `rows_after` and the updated `revenue_total` for each `model`."""
    before_summary = summarize(read_version_tables(before)).select(
        "model", F.col("row_count").alias("rows_before")
    )
    after_summary = summarize(read_version_tables(after)).select(
        "model", F.col("row_count").alias("rows_after"), "revenue_total"
    )
    return before_summary.join(after_summary, "model")


def warehouse_incremental_run(
    spark: SparkSession, data_dir: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Apply the feed to the stored warehouse and report the rows added to and removed from each table.

    If the warehouse does not exist yet, it is initialized from the raw table. The result matches a full rebuild from
    the merged lines, but only the affected months of the fact table and the wide mart are rewritten. All tables are
    published atomically, so an interrupted run can safely be rerun.
    """
    warehouse = VersionedWarehouse(
        PublishedFolder(spark, target or scratch_path(spark, "warehouse")), as_of=as_of
    )
    warehouse.start(read_raw(spark, data_dir))
    before = warehouse.folder.current()
    warehouse.apply_feed(read_table(spark, data_dir, "invoice_feed"))
    after = warehouse.folder.current()
    report = compare_model_sizes(before, after).join(
        count_row_changes(before, after), "model"
    )
    return report.select(
        "model",
        "rows_before",
        "rows_added",
        "rows_removed",
        "rows_after",
        "revenue_total",
    )
