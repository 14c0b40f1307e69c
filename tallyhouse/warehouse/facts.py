"""The hash-keyed sales fact table and its clustered and partitioned storage layouts."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import require_equal
from tallyhouse.functions.dates import date_key
from tallyhouse.functions.keys import UNKNOWN_CUSTOMER, customer_hash_key, hash_key
from tallyhouse.functions.money import LINE_MONEY, PRICE, line_value, money_total
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.sinks import (
    cluster_rows,
    overwrite,
    overwrite_partitioned,
    read_partitioned,
)
from tallyhouse.warehouse.staging import stage_invoice_lines

FACT_SCHEMA = (
    "invoice_no string, date_key int, product_key string, customer_key string, invoice_date date, "
    f"transaction_type string, quantity bigint, unit_price {PRICE}, revenue {LINE_MONEY}"
)
CLUSTER_COLUMNS = ("invoice_date", "transaction_type", "customer_key")
# Binary sentinel that preserves the unknown member's sort position among the hex keys: between 9f... and a0...
_UNKNOWN_BINARY_KEY = b"\xa0"


def sales_fact(
    lines: DataFrame, apply_layout: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> DataFrame:
    """Build one fact row per staged line. Keys are derived from the line itself, so no joins are needed.

    `apply_layout` applies the storage layout while the rows are still narrow, before the product hash key is added.
    """
    detail_cols = [
        "invoice_date",
        "transaction_type",
        "quantity",
        "unit_price",
        "revenue",
    ]
    rows = apply_layout(
        lines.select(
            "invoice_no",
            "stock_code",
            customer_hash_key().alias("customer_key"),
            *detail_cols,
        )
    )
    return rows.select(
        "invoice_no",
        date_key("invoice_date").alias("date_key"),
        hash_key("stock_code").alias("product_key"),
        "customer_key",
        *detail_cols,
    )


def _cluster_fact_rows(rows: DataFrame) -> DataFrame:
    """Cluster the rows, using a binary customer key and recomputing revenue afterwards to reduce shuffle size."""
    key = F.col("customer_key")
    encoded_key = F.when(key == UNKNOWN_CUSTOMER, _UNKNOWN_BINARY_KEY).otherwise(
        F.unhex(key)
    )
    decoded_key = F.when(key == _UNKNOWN_BINARY_KEY, UNKNOWN_CUSTOMER).otherwise(
        F.lower(F.hex(key))
    )
    clustered = cluster_rows(
        rows.drop("revenue").withColumn("customer_key", encoded_key), CLUSTER_COLUMNS
    )
    revenue = line_value("quantity", "unit_price").cast(LINE_MONEY)
    return clustered.withColumns({"customer_key": decoded_key, "revenue": revenue})


def write_clustered_fact(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite the fact table at `path`, clustered by date, type and customer, and validate its row count."""
    fact = overwrite(sales_fact(lines, _cluster_fact_rows), path)
    require_equal("fact rows against staged lines", fact.count(), lines.count())
    return fact


def write_partitioned_fact(lines: DataFrame, path: str) -> DataFrame:
    """Overwrite the fact table at `path`, partitioned by invoice date.

    Rebalancing writes a single file for a small partition and splits a large one across as many tasks as needed.
    """
    fact = sales_fact(lines, lambda rows: rows.hint("rebalance", "invoice_date"))
    return overwrite_partitioned(fact, path, "invoice_date")


def read_fact_between(
    spark: SparkSession, path: str, first_day: date, last_day: date
) -> DataFrame:
    """Read the fact rows from `first_day` to `last_day`, inclusive.

    The date filter prunes partitions or, in the clustered layout, skips row groups outside the range.
    """
    return read_partitioned(spark, path, FACT_SCHEMA).filter(
        F.col("invoice_date").between(first_day, last_day)
    )


def control_totals(fact: DataFrame) -> DataFrame:
    """Compute line count, invoice count and revenue per day and type, to reconcile a fact table with its source."""
    return fact.groupBy("invoice_date", "transaction_type").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("invoice_no").alias("invoices"),
        money_total("revenue").alias("revenue"),
    )


def fct_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the sales fact table at line grain, clustered by date, type and customer, and return the written rows.

    Reports filter on these three columns, so most files can be skipped. The job fails if the written row count
    differs from staging.
    """
    return write_clustered_fact(
        stage_invoice_lines(spark, data_dir), target or scratch_path(spark, "fct_sales")
    )


def fact_partitioned_write(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the sales fact table partitioned by invoice date and return its control totals per day and type.

    This layout is intended for date range queries; see `read_fact_between`. Old partitions never expire.
    """
    lines = stage_invoice_lines(spark, data_dir)
    return control_totals(
        write_partitioned_fact(lines, target or scratch_path(spark, "daily_fact"))
    )
