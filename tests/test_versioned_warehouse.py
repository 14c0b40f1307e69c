"""Tests for warehouse feed updates and customer erasure: partition rewrites, retained files and interrupted runs."""

import hashlib
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.errors import DataCheckError
from tallyhouse.plans.erasure import dormant_customer_erasure
from tallyhouse.plans.versioned_warehouse import VersionedWarehouse, read_stored_tables
from tallyhouse.sources.published import PublishedFolder
from tests.helpers import (
    assert_tables_equal,
    expected_result,
    line,
    raw,
    table,
    write_tables,
)

DERIVED_TABLES = (
    "dim_product",
    "dim_customer",
    "fct_sales",
    "mart_sales",
    "mart_monthly_revenue",
    "mart_rfm",
)
DERIVED_TABLES += ("mart_cohort_retention",)
LINES = [
    line("1", "MUG", at="2010-01-15 10:00", customer_id=101, description="OLD"),
    line("2", "PAN", at="2010-02-15 10:00", customer_id=102),
    line("3", "LID", at="2010-03-15 23:59", customer_id=103),
    line("C4", "PAN", -1, at="2010-03-16 00:00", customer_id=102),
]
CUTOFF = date(2010, 3, 16)


@pytest.fixture(scope="module")
def first_version(spark, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("versioned"))
    VersionedWarehouse(PublishedFolder(spark, warehouse_dir)).start(raw(spark, *LINES))
    return warehouse_dir


@pytest.fixture
def warehouse(spark, first_version, tmp_path):
    return VersionedWarehouse(
        PublishedFolder(
            spark, str(shutil.copytree(first_version, tmp_path / "warehouse"))
        )
    )


def assert_matches_full_rebuild(spark, target, lines, tmp_dir):
    tables = read_stored_tables(spark, str(target))
    data_dir = write_tables(tmp_dir / "rebuild", {"invoice_lines": lines})
    for name in DERIVED_TABLES:
        assert_tables_equal(tables[name], expected_result(data_dir, name))


def get_rewritten_partitions(before, after, model):
    changed_parts = (
        name
        for name in before.parts | after.parts
        if before.parts.get(name) != after.parts.get(name)
    )
    return sorted(
        name.partition("/")[2]
        for name in changed_parts
        if name.partition("/")[0] == model
    )


def test_erasure_fails_when_previous_version_files_are_retained(
    spark, warehouse, empty_data
):
    before = warehouse.folder.current()
    with pytest.raises(DataCheckError, match="2 erased customers"):
        dormant_customer_erasure(spark, empty_data, before.root, CUTOFF)
    after = warehouse.folder.current()
    assert (
        before.read("dim_customer").count() == 4
        and after.read("dim_customer").count() == 2
    )
    assert get_rewritten_partitions(before, after, "fct_sales") == [
        "2010-01",
        "2010-03",
    ]
    assert not any(
        get_rewritten_partitions(before, after, model)
        for model in ("dim_date", "dim_product", "mart_monthly_revenue")
    )
