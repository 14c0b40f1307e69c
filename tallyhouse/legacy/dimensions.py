"""Product and customer dimensions of the star schema, with dense integer surrogate keys."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.keys import (
    UNKNOWN_COUNTRY,
    UNKNOWN_CUSTOMER,
    UNKNOWN_CUSTOMER_NUMBER,
)
from tallyhouse.functions.rules import is_product
from tallyhouse.legacy.lines import clean, clean_without_dedup
from tallyhouse.operators.frames import single_row_df
from tallyhouse.operators.grouped import most_frequent
from tallyhouse.operators.ranking import with_row_number
from tallyhouse.sources.tables import read_raw

log = logging.getLogger(__name__)

# A customer who buys from two countries gets two dimension rows.
CUSTOMER_NATURAL_KEY = ("customer_id", "country")


def numbered_products(lines: DataFrame) -> DataFrame:
    """Build the product dimension from clean lines. A description is null only if the code never had a valid one."""
    lines_with_code = lines.filter(F.col("stock_code").isNotNull())
    products = most_frequent(
        lines_with_code, "stock_code", "description", null_competes=False
    )
    return with_row_number(products, ["stock_code"], "product_key").select(
        "product_key",
        "stock_code",
        "description",
        F.lit(None).cast("string").alias("category"),
        is_product().alias("is_product"),
    )


def get_customers_first_seen(lines: DataFrame) -> DataFrame:
    """Return each non-guest customer and country pair with its `first_seen` timestamp."""
    customer_lines = lines.filter(F.col("customer_id").isNotNull())
    return customer_lines.groupBy(*CUSTOMER_NATURAL_KEY).agg(
        F.min("invoice_date").alias("first_seen")
    )


def with_customer_keys(customers: DataFrame, first_key: int = 1) -> DataFrame:
    """Assign surrogate keys to the output of `get_customers_first_seen` in order of first appearance."""
    sort_cols = ["first_seen", F.col("customer_id").cast("bigint"), "country"]
    return with_row_number(customers, sort_cols, "customer_key", first_key).select(
        "customer_key", *CUSTOMER_NATURAL_KEY
    )


def numbered_customers(lines: DataFrame) -> DataFrame:
    """Build the customer dimension from clean lines, including the unknown member with key -1."""
    unknown_member = single_row_df(
        lines.sparkSession,
        customer_key=UNKNOWN_CUSTOMER_NUMBER,
        customer_id=UNKNOWN_CUSTOMER,
        country=UNKNOWN_COUNTRY,
    )
    return with_customer_keys(get_customers_first_seen(lines)).unionByName(
        unknown_member
    )


def legacy_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stock code, keyed in code order, with its most frequent description and a product flag.

    Postage, fees and manual entries have codes too; `is_product` keeps them out of product rankings. The category
    is left null for `categorize_products` to populate.
    """
    products = numbered_products(clean(read_raw(spark, data_dir)))
    log.info(
        "%d stock codes are not products", products.filter(~F.col("is_product")).count()
    )
    return products


def legacy_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer and country, keyed in order of first appearance, plus the unknown member.

    This grain preserves each sale's country, but splits a customer who moved across multiple rows.
    """
    return numbered_customers(clean_without_dedup(read_raw(spark, data_dir)))
