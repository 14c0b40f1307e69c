"""Test that the versioned warehouse shuffles only lines that change or need different dimension attributes."""

from decimal import Decimal

import pytest

from tallyhouse.operators.filters import BloomFilter
from tallyhouse.operators.joins import sparse_lookup
from tallyhouse.plans.versioned_warehouse import (
    count_row_changes,
    warehouse_incremental_run,
)
from tallyhouse.sources.published import PublishedFolder
from tests.helpers import assert_tables_equal, frame, sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_row_changes_include_swapped_nulls_and_modified_duplicates(spark, tmp_path):
    folder = PublishedFolder(spark, str(tmp_path))
    one = Decimal(1)
    versions = []
    for rows in (
        [("1", one, None), *[("2", one, one)] * 2],
        [("1", None, one), *[("2", one, -one)] * 2],
    ):
        with folder.change() as transaction:
            transaction.put(
                "fct_sales",
                frame(
                    spark,
                    "invoice_no string, unit_price decimal, revenue decimal",
                    rows,
                ),
            )
        versions.append(folder.current())
    assert ("fct_sales", 3, 3) in sorted_rows(count_row_changes(*versions))


@pytest.mark.parametrize(("words", "at_most"), [(1, 10_000), (1024, 250)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, words, at_most):
    df = spark.range(10_000).selectExpr("nullif(id, 0) AS key")
    members_df = df.filter("key IS NULL OR key % 50 = 0")
    actual = sorted_rows(BloomFilter(members_df, words).narrow(df))
    assert set(sorted_rows(members_df)) <= set(actual) and len(actual) <= at_most


@pytest.mark.parametrize("how", ["left", "inner"])
def test_sparse_lookup_matches_regular_join(spark, how):
    df = spark.range(1000).selectExpr("nullif(id % 300, 0) AS key", "id")
    dimension_df = frame(
        spark,
        "key bigint, value string",
        [(None, "a"), (1, "b"), (1, "c"), (2, None), (999, "d")],
    )
    assert_tables_equal(
        sparse_lookup(df, dimension_df, ["key"], how), df.join(dimension_df, "key", how)
    )
