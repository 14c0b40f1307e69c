"""Upserts for dimensions with integer surrogate keys. Existing facts reference these keys, so they never change."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.legacy.dimensions import (
    CUSTOMER_NATURAL_KEY,
    get_customers_first_seen,
    with_customer_keys,
)
from tallyhouse.legacy.lines import clean_without_dedup
from tallyhouse.operators.grouped import most_frequent
from tallyhouse.operators.ranking import with_row_number
from tallyhouse.quality.checks import require_passed, run_tests, unique
from tallyhouse.sources.published import PublishedFolder
from tallyhouse.sources.scratch import materialize, scratch_path
from tallyhouse.sources.tables import read_raw, read_table


def _next_surrogate_key(existing: DataFrame, key_col: str) -> int:
    return existing.agg(F.greatest(F.max(key_col), F.lit(0))).first()[0] + 1


def merge_products(existing: DataFrame, raw: DataFrame) -> DataFrame:
    """Update existing product descriptions and insert new products, assigning surrogate keys in stock code order."""
    product_lines = clean_without_dedup(raw).filter(F.col("stock_code").isNotNull())
    incoming = materialize(
        most_frequent(product_lines, "stock_code", "description", null_competes=False)
    )

    merged_description = F.coalesce("incoming_description", "description")
    refreshed = existing.join(
        incoming.toDF("stock_code", "incoming_description"), "stock_code", "left"
    ).select(
        "product_key",
        "stock_code",
        merged_description.alias("description"),
        "category",
        F.when(merged_description.eqNullSafe(F.col("description")), "unchanged")
        .otherwise("updated")
        .alias("action"),
    )
    new_products = incoming.join(existing, "stock_code", "anti")
    inserts = with_row_number(
        new_products,
        ["stock_code"],
        "product_key",
        _next_surrogate_key(existing, "product_key"),
    )
    return refreshed.unionByName(
        inserts.withColumn("action", F.lit("inserted")), allowMissingColumns=True
    )


def merge_customers(existing: DataFrame, raw: DataFrame) -> DataFrame:
    """Keep existing customers unchanged and insert new ones, assigning surrogate keys in order of first appearance."""
    incoming = get_customers_first_seen(
        clean_without_dedup(raw).filter(F.col("country").isNotNull())
    )
    new_customers = materialize(
        incoming.join(existing, list(CUSTOMER_NATURAL_KEY), "anti")
    )
    inserts = with_customer_keys(
        new_customers, _next_surrogate_key(existing, "customer_key")
    )
    return existing.withColumn("action", F.lit("kept")).unionByName(
        inserts.withColumn("action", F.lit("inserted"))
    )


def _upsert(
    path: str,
    name: str,
    seed: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    unique_keys: Sequence[Sequence[str]],
) -> DataFrame:
    """Merge into the dimension at `path`, creating it from `seed` if missing. Publish only if `unique_keys` hold."""
    folder = PublishedFolder(seed.sparkSession, path)
    with folder.change() as transaction:
        if name not in transaction.parts:
            transaction.put(name, seed)
    with folder.change() as transaction:
        merged = materialize(merge_fn(transaction.read(name)))
        staged = transaction.put(name, merged.drop("action"))
        require_passed(
            run_tests([unique(name, *key) for key in unique_keys], {name: staged})
        )
    return merged


def upsert_products(raw: DataFrame, seed: DataFrame, path: str) -> DataFrame:
    """Merge raw invoice lines into the product dimension at `path`, creating it from `seed` if missing."""
    unique_keys = [["product_key"], ["stock_code"]]
    return _upsert(
        path,
        "dim_product",
        seed,
        lambda existing: merge_products(existing, raw),
        unique_keys,
    )


def upsert_customers(raw: DataFrame, seed: DataFrame, path: str) -> DataFrame:
    """Merge raw invoice lines into the customer dimension at `path`, creating it from `seed` if missing."""
    unique_keys = [["customer_key"], CUSTOMER_NATURAL_KEY]
    return _upsert(
        path,
        "dim_customer",
        seed,
        lambda existing: merge_customers(existing, raw),
        unique_keys,
    )


def product_dimension_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the raw table's products into the dimension and return each product with its merge action.

    Existing stock codes keep their key and category and are updated to their most frequent description. New codes get
    consecutive keys after the current maximum. No rows are deleted, and the change is published atomically.
    """
    seed = read_table(spark, data_dir, "product_register")
    return upsert_products(
        read_raw(spark, data_dir), seed, target or scratch_path(spark, "dim_product")
    )


def customer_dimension_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert new (customer, country) pairs into the dimension and return each row marked as kept or inserted.

    New pairs get consecutive keys after the current maximum in order of first appearance, so existing facts stay valid.
    """
    seed = read_table(spark, data_dir, "customer_register")
    return upsert_customers(
        read_raw(spark, data_dir), seed, target or scratch_path(spark, "dim_customer")
    )
