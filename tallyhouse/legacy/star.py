"""Resolve the star schema's publish target and aggregate its fact table to the two grains used by dashboard reports."""

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.keys import UNKNOWN_CUSTOMER_NUMBER
from tallyhouse.legacy.schema import STAR
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.targets import DatabaseTarget, FolderTarget, Target

DATABASE_URL_SETTING = "spark.tallyhouse.database.url"


def resolve_star_target(
    spark: SparkSession, folder: str, database_url: str | None = None
) -> Target:
    """Return a JDBC target for `database_url` or `DATABASE_URL_SETTING`, falling back to `folder/star`."""
    url = database_url or spark.conf.get(DATABASE_URL_SETTING, None)
    return (
        DatabaseTarget(spark, STAR, url)
        if url
        else FolderTarget(spark, STAR, posixpath.join(folder, "star"))
    )


def with_dates(facts: DataFrame, star: Mapping[str, DataFrame]) -> DataFrame:
    """Add `invoice_date` from `dim_date`, which is safe to broadcast from any source (at most 366 rows a year)."""
    dates = star["dim_date"].select(
        "date_key", F.col("full_date").alias("invoice_date")
    )
    return facts.join(F.broadcast(dates), "date_key")


def compute_order_totals(star: Mapping[str, DataFrame]) -> DataFrame:
    """Sum revenue by invoice, date, transaction type and customer.

    Column names match the cleaned line items. Guest orders have a null customer id.
    """
    fact_sales = star["fact_sales"]
    orders = fact_sales.groupBy(
        "invoice_no", "date_key", "transaction_type", "customer_key"
    )
    known_customers = star["dim_customer"].filter(
        F.col("customer_key") != UNKNOWN_CUSTOMER_NUMBER
    )
    totals = lookup(
        orders.agg(F.sum("revenue").alias("revenue")),
        known_customers,
        ["customer_key"],
        key_source=fact_sales,
    )
    return with_dates(totals, star)


def compute_product_totals(star: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate line count (`lines`), quantity and revenue by product and transaction type.

    Column names match the cleaned line items.
    """
    aggregations = [
        F.count("*").alias("lines"),
        *[F.sum(name).alias(name) for name in ("quantity", "revenue")],
    ]
    totals = (
        star["fact_sales"].groupBy("product_key", "transaction_type").agg(*aggregations)
    )
    return totals.join(star["dim_product"], "product_key")
