"""Test that incremental merges write only changed data and are idempotent."""

from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest

from tallyhouse.errors import DataCheckError
from tallyhouse.plans import incremental
from tallyhouse.plans.dimension_upserts import upsert_customers, upsert_products
from tallyhouse.sources import files
from tallyhouse.sources.published import PublishedFolder
from tallyhouse.sources.tables import read_raw
from tests.helpers import (
    assert_tables_equal,
    expected_result,
    line,
    make_message,
    raw,
    sorted_rows,
    table,
)
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture
def fact(spark, tmp_path):
    """Create a fact table with invoices 1 to 4, one per month from January to April, each with revenue 10."""
    folder = PublishedFolder(spark, str(tmp_path / "fact"))
    lines = [
        line(str(month), quantity=4, at=f"2010-0{month}-15 10:00")
        for month in range(1, 5)
    ]
    incremental.initialize_fact(folder, raw(spark, *lines))
    return folder


@pytest.fixture
def move_to_march(spark):
    """Return a feed that moves February's only invoice to March with revenue 20. The message is duplicated."""
    revision_message = make_message(
        1, revision=2, invoice="2", quantity=8, at="2010-03-02 10:00"
    )
    return table(spark, "invoice_feed", [revision_message, revision_message])


def read_stored_invoices(fact):
    return sorted_rows(incremental.read_fact(fact), "invoice_no", "revision", "revenue")


def test_merge_rewrites_only_affected_month_partitions(fact, move_to_march):
    parts_before = fact.current().parts
    assert incremental.merge_feed(fact, move_to_march) == ["2010-02", "2010-03"]
    merged_version = fact.current()
    unchanged_parts = {
        f"{table}/{month}"
        for table in ("lines", "lines_index")
        for month in ("2010-01", "2010-04")
    }
    assert {
        part
        for part in parts_before
        if merged_version.parts.get(part) == parts_before[part]
    } == unchanged_parts
    assert read_stored_invoices(fact) == [
        ("1", 0, 10),
        ("2", 2, 20),
        ("3", 0, 10),
        ("4", 0, 10),
    ]
    assert incremental.merge_feed(fact, move_to_march) == []
    assert fact.current() == merged_version


def test_merge_does_not_read_lines_from_unaffected_partitions(fact, move_to_march):
    unaffected_files = list(Path(fact.root).glob("data/lines-*/*=2010-0[14]/part-*"))
    for file in unaffected_files:
        # Intentionally corrupt the file so that the merge fails if it is read.
        file.write_text("not Parquet")
    assert len(unaffected_files) == 2
    assert incremental.merge_feed(fact, move_to_march) == ["2010-02", "2010-03"]


def test_merge_interrupted_before_publish_can_be_retried(fact, move_to_march):
    with patch.object(
        files, "create_text", side_effect=KeyboardInterrupt
    ), pytest.raises(KeyboardInterrupt):
        incremental.merge_feed(fact, move_to_march)
    assert ("2", 0, 10) in read_stored_invoices(fact)
    incremental.merge_feed(fact, move_to_march)
    assert read_stored_invoices(fact) == [
        ("1", 0, 10),
        ("2", 2, 20),
        ("3", 0, 10),
        ("4", 0, 10),
    ]


def test_merging_overlapping_batches_matches_single_merge(spark, odd_data, tmp_path):
    fact = PublishedFolder(spark, str(tmp_path))
    messages = generate_edge_case_tables()["invoice_feed"]
    incremental.initialize_fact(fact, read_raw(spark, odd_data))
    for batch in (messages[:200], messages[150:]):
        incremental.merge_feed(fact, table(spark, "invoice_feed", batch))
    assert_tables_equal(
        incremental.read_fact(fact), expected_result(odd_data, "fact_merge_invoices")
    )


def test_refresh_drops_empty_month_and_recomputes_subsequent_growth(
    spark, fact, move_to_march, tmp_path
):
    mart = PublishedFolder(spark, str(tmp_path / "mart"))
    incremental.refresh_mart(mart, fact)
    postage_df = table(
        spark,
        "invoice_feed",
        [make_message(2, invoice="9", stockcode="POST", at="2010-01-20 10:00")],
    )
    incremental.merge_feed(fact, move_to_march.union(postage_df))
    assert incremental.refresh_mart(mart, fact) == ["2010-02", "2010-03"]
    refreshed_version = mart.current()
    assert sorted_rows(
        refreshed_version.read(incremental.MART_NAME),
        "year_month",
        "revenue",
        "mom_growth_pct",
    ) == [
        ("2010-01", 10, None),
        ("2010-03", 30, 200),
        ("2010-04", 10, Decimal("-66.67")),
    ]
    assert incremental.refresh_mart(mart, fact) == []
    assert mart.current() == refreshed_version


def product(key, code, description, category=None):
    return {
        "product_key": key,
        "stock_code": code,
        "description": description,
        "category": category,
    }


def test_product_upsert_preserves_surrogate_keys_and_is_idempotent(spark, tmp_path):
    products_df = table(
        spark,
        "product_register",
        [product(40, "2", "OLD", "kitchen"), product(7, "3", "KEPT")],
    )
    lines_df = raw(
        spark,
        line(stockcode="2"),
        line(stockcode="3", description="nan"),
        *map(line, "12", ["9", "10"]),
    )
    expected = [
        (7, "3", "KEPT", None),
        (40, "2", "RED MUG", "kitchen"),
        (41, "10", "RED MUG", None),
    ]
    expected += [(42, "9", "RED MUG", None)]
    for actions in (
        ["unchanged", "updated", "inserted", "inserted"],
        ["unchanged"] * 4,
    ):
        merged_df = upsert_products(lines_df, products_df, str(tmp_path))
        assert sorted_rows(merged_df) == [
            (*row, action) for row, action in zip(expected, actions)
        ]


def test_customer_upsert_assigns_keys_from_one_and_is_idempotent(spark, tmp_path):
    customers_df = table(
        spark,
        "customer_register",
        [{"customer_key": -1, "customer_id": "UNKNOWN", "country": "Unknown"}],
    )
    lines_df = raw(
        spark,
        line(customer_id=10),
        line(customer_id=9),
        line(customer_id=8, country=None),
    )
    for action in ("inserted", "kept"):
        actual = sorted_rows(
            upsert_customers(lines_df, customers_df, str(tmp_path)),
            "customer_key",
            "customer_id",
            "action",
        )
        assert actual == [(-1, "UNKNOWN", "kept"), (1, "9", action), (2, "10", action)]


def test_upsert_with_duplicate_stock_code_is_not_published(spark, tmp_path):
    products_df = table(
        spark, "product_register", [product(1, "2", "ONCE"), product(2, "2", "TWICE")]
    )
    with pytest.raises(DataCheckError, match="stock_code.unique"):
        upsert_products(raw(spark, line()), products_df, str(tmp_path))
    assert_tables_equal(
        PublishedFolder(spark, str(tmp_path)).current().read("dim_product"), products_df
    )
