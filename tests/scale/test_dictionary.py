"""Test that the data dictionary's trial build needs only one full shuffle, to cluster the fact table."""

import pytest

from tallyhouse.plans.documentation import warehouse_dictionary
from tests.helpers import sorted_rows, write_tables
from tests.volumes import SALES_LINES, shuffles_of_all_lines


@pytest.mark.usefixtures("as_if_large")
def test_build_populates_product_descriptions_with_one_full_shuffle(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"invoice_lines": SALES_LINES})
    with shuffles_of_all_lines(spark, 1):
        column_stats = sorted_rows(
            warehouse_dictionary(spark, data_dir),
            "model",
            "column_name",
            "row_count",
            "null_count",
        )
    assert ("stage_invoice_lines", "description", 6000, 62) in column_stats
    assert ("mart_sales", "description", 6000, 0) in column_stats


def test_description_counts_are_not_recomputed(spark, tmp_path):
    lines = [
        {**line, "description": f"MUG {index}"}
        for index, line in enumerate(SALES_LINES)
    ]
    data_dir = write_tables(tmp_path, {"invoice_lines": lines})
    # One shuffle clusters the fact table, and one counts the descriptions.
    with shuffles_of_all_lines(spark, 2):
        column_stats = sorted_rows(
            warehouse_dictionary(spark, data_dir),
            "model",
            "column_name",
            "smallest",
            "largest",
        )
    assert ("dim_product", "description", "MUG 0", "MUG 1006") in column_stats
