"""Erase dormant customers. Their lines are converted to guest lines, so all revenue totals are preserved."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import DataCheckError
from tallyhouse.functions.keys import UNKNOWN_CUSTOMER, hash_key
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import sparse_lookup
from tallyhouse.operators.partitions import limit_split_size
from tallyhouse.period import AS_OF
from tallyhouse.plans.versioned_warehouse import (
    COUNTRY_COUNTS_TABLE,
    FACT_TABLE,
    ORDERS_TABLE,
    RAW_TABLE,
    WIDE_SALES_TABLE,
    DESCRIPTION_COUNTS_TABLE,
    VersionedWarehouse,
    compare_model_sizes,
    read_version_tables,
)
from tallyhouse.sources.published import PublishedFolder, Version
from tallyhouse.sources.scratch import materialize, scratch_path, scratch_scope
from tallyhouse.sources.tables import read_raw

DORMANCY_CUTOFF = AS_OF.replace(year=AS_OF.year - 1)

# Every stored table that contains customer identifiers, mapped to the DDL of its identifier column.
CUSTOMER_COLUMNS = {
    RAW_TABLE.name: "customer_id double",
    COUNTRY_COUNTS_TABLE.name: "customer_id bigint",
    **dict.fromkeys(
        [
            FACT_TABLE.name,
            WIDE_SALES_TABLE.name,
            ORDERS_TABLE.name,
            "dim_customer",
            "mart_rfm",
        ],
        "customer_key string",
    ),
}
_TABLES_WITHOUT_CUSTOMER_DATA = (
    DESCRIPTION_COUNTS_TABLE.name,
    "dim_product",
    "mart_monthly_revenue",
)


def erase_dormant_customers(warehouse: VersionedWarehouse, cutoff: date) -> None:
    """Publish a version without the customers who have no transactions of any type on or after the cutoff."""
    with warehouse.folder.change() as draft, scratch_scope(draft.spark):
        customer_lines = RAW_TABLE.read(draft).filter(F.col("customer_id").isNotNull())
        last_activity = customer_lines.groupBy("customer_id").agg(
            F.max(F.to_date(RAW_TABLE.day)).alias("last_day")
        )
        dormant = materialize(last_activity.filter(F.col("last_day") < cutoff))
        months = COUNTRY_COUNTS_TABLE.months_of(
            COUNTRY_COUNTS_TABLE.read(draft).join(dormant, "customer_id", "semi")
        )
        if months:
            lines = RAW_TABLE.read(draft, months)
            active_customer_id = F.when(
                F.col("last_day").isNull(), F.col("customer_id")
            )
            anonymized = sparse_lookup(lines, dormant, ["customer_id"]).withColumn(
                "customer_id", active_customer_id
            )
            with limit_split_size(draft.spark):
                RAW_TABLE.put(draft, anonymized.select(*lines.columns), months)
            warehouse.derive(draft, months, unaffected=_TABLES_WITHOUT_CUSTOMER_DATA)


def count_residual_customers(folder: PublishedFolder) -> int:
    """Count customers that appear in the stored files of any version but not in the current customer dimension."""
    key_dfs = [folder.spark.range(0).select(F.lit("").alias("customer_key"))]
    for table, column_ddl in CUSTOMER_COLUMNS.items():
        if paths := folder.folders_of(table):
            customers = (
                folder.spark.read.schema(column_ddl)
                .option("recursiveFileLookup", "true")
                .parquet(*paths)
            )
            customers = customers.dropna().distinct()
            if "customer_id" in customers.columns:
                customers = customers.select(
                    F.col("customer_id").cast("bigint")
                ).select(hash_key("customer_id"))
            key_dfs.append(customers.toDF("customer_key"))
    return (
        union_all(key_dfs)
        .subtract(folder.current().read("dim_customer").select("customer_key"))
        .count()
    )


def _customer_changes(before: Version, after: Version) -> DataFrame:
    """Count the removed keys and the current unknown-member rows for each `model` with customer keys."""
    key = F.col("customer_key")
    rows = union_all(
        table.select(
            F.lit(model).alias("model"), key, F.lit(version is after).alias("now")
        )
        for version in (before, after)
        for model, table in read_version_tables(version).items()
        if "customer_key" in table.columns
    )
    key_counts = rows.groupBy("model", key).agg(F.count_if("now").alias("rows_now"))
    return key_counts.groupBy("model").agg(
        F.count_if(F.col("rows_now") == 0).alias("customers_erased"),
        F.sum(F.when(key == UNKNOWN_CUSTOMER, F.col("rows_now"))).alias("unknown_rows"),
    )


def dormant_customer_erasure(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = DORMANCY_CUTOFF,
    as_of: date = AS_OF,
) -> DataFrame:
    """Erase customers inactive since the cutoff from the stored raw copy and warehouse; return a per-table report.

    If the warehouse does not exist yet, it is initialized from the raw table, which is never modified. Superseded
    files written by this run are deleted, then all remaining files are scanned for erased customers. Files from
    earlier runs are never deleted here: if they contain an erased customer, the job fails until the `retired`
    folders are removed.
    """
    folder = PublishedFolder(spark, target or scratch_path(spark, "warehouse"))
    warehouse = VersionedWarehouse(folder, as_of=as_of)
    warehouse.start(read_raw(spark, data_dir))
    before = folder.current()
    erase_dormant_customers(warehouse, cutoff)
    after = folder.current()

    has_customer_key = F.col("model").isin(*CUSTOMER_COLUMNS)
    counts = [
        F.when(has_customer_key, F.zeroifnull(name)).alias(name)
        for name in ("customers_erased", "unknown_rows")
    ]
    report = compare_model_sizes(before, after).join(
        _customer_changes(before, after), "model", "left"
    )
    report = materialize(
        report.select("model", "rows_before", "rows_after", *counts, "revenue_total")
    )

    folder.discard_own_retired()
    if residual_count := count_residual_customers(folder):
        raise DataCheckError(
            f"{residual_count} erased customers are still named in the retired folders of {folder.root}"
        )
    return report
