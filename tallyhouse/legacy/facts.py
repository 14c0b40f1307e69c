"""Fact table of the star schema, with natural keys resolved to the dimensions' surrogate keys."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_key
from tallyhouse.functions.keys import UNKNOWN_CUSTOMER_NUMBER
from tallyhouse.functions.money import LINE_MONEY
from tallyhouse.legacy.dimensions import CUSTOMER_NATURAL_KEY
from tallyhouse.legacy.lines import clean, clean_without_dedup
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import scratch_path
from tallyhouse.sources.sinks import overwrite
from tallyhouse.sources.tables import read_raw, read_table

log = logging.getLogger(__name__)


class FailedLookups(NamedTuple):
    """Counts of lines with no matching product key and of non-guest lines with no matching customer key."""

    products: int
    customers: int


def build_fact_with_keys(
    lines: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Build one fact row per clean line. Each dimension must be unique on its natural key.

    An unmatched product gets a null key. Unmatched customers and guests both map to the unknown member; the
    extra column `is_guest` distinguishes them.
    """
    keys = lines if key_source is None else key_source
    joined = lookup(
        lines,
        products.select("stock_code", "product_key"),
        ["stock_code"],
        key_source=keys,
    )
    joined = lookup(
        joined,
        customers.select(*CUSTOMER_NATURAL_KEY, "customer_key"),
        CUSTOMER_NATURAL_KEY,
        key_source=keys,
    )
    return joined.select(
        date_key("invoice_date").alias("date_key"),
        "product_key",
        F.coalesce("customer_key", F.lit(UNKNOWN_CUSTOMER_NUMBER)).alias(
            "customer_key"
        ),
        "invoice_no",
        "quantity",
        "unit_price",
        F.col("revenue").cast(LINE_MONEY),
        "transaction_type",
        F.col("customer_id").isNull().alias("is_guest"),
    )


def count_failed_lookups(fact: DataFrame) -> FailedLookups:
    """Count rows with an unmatched product or customer in the stored output of `build_fact_with_keys`."""
    is_unmatched_customer = (F.col("customer_key") == UNKNOWN_CUSTOMER_NUMBER) & ~F.col(
        "is_guest"
    )
    return FailedLookups(
        *fact.agg(
            F.count_if(F.col("product_key").isNull()), F.count_if(is_unmatched_customer)
        ).first()
    )


def build_product_key_lookup(register: DataFrame) -> DataFrame:
    """Return one key per stock code. For duplicate codes, keep the oldest key to prevent join fan-out."""
    return register.groupBy("stock_code").agg(F.min("product_key").alias("product_key"))


def build_customer_key_lookup(register: DataFrame) -> DataFrame:
    """Return one key per customer and country, deduplicated as in `build_product_key_lookup`."""
    return register.groupBy(*CUSTOMER_NATURAL_KEY).agg(
        F.min("customer_key").alias("customer_key")
    )


def legacy_fact_lookup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the clean lines with the registers' surrogate keys; lines whose lookup fails are kept and counted.

    The registers lag behind the transactions, and dropping such lines would understate revenue. An unmatched product
    gets a null key, and an unmatched customer maps to the unknown member.
    """
    raw = read_raw(spark, data_dir)
    fact = build_fact_with_keys(
        clean(raw),
        build_product_key_lookup(read_table(spark, data_dir, "product_register")),
        build_customer_key_lookup(read_table(spark, data_dir, "customer_register")),
        key_source=clean_without_dedup(raw),
    )
    stored = overwrite(fact, target or scratch_path(spark, "fact_sales"))
    log.info("failed lookups: %d products, %d customers", *count_failed_lookups(stored))
    return stored.drop("is_guest")
