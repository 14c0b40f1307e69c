"""Test that the wide mart looks up attributes from large dimensions without a full shuffle of the lines."""

import pytest

from tallyhouse.warehouse.marts import mart_sales
from tests.helpers import assert_tables_equal, expected_result, write_tables
from tests.volumes import SALES_LINES, shuffles_of_all_lines


@pytest.mark.usefixtures("as_if_large")
def test_shuffles_only_lines_whose_attributes_differ_from_dimension(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"invoice_lines": SALES_LINES})
    with shuffles_of_all_lines(spark, 0):
        assert_tables_equal(
            mart_sales(spark, data_dir), expected_result(data_dir, "mart_sales")
        )


@pytest.mark.usefixtures("as_if_large")
def test_lines_with_mismatched_descriptions_are_not_shuffled_for_customer_join(
    spark, tmp_path
):
    lines = [
        {
            **line,
            "description": f"MUG {index % 3}",
            "stockcode": line["stockcode"] if index % 50 else None,
        }
        for index, line in enumerate(SALES_LINES)
    ]
    data_dir = write_tables(tmp_path, {"invoice_lines": lines})
    with shuffles_of_all_lines(spark, 1):
        assert_tables_equal(
            mart_sales(spark, data_dir), expected_result(data_dir, "mart_sales")
        )
