"""Test that the fact table is clustered on narrow rows and still written in lexicographic key order."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.sources.sinks import cluster_rows, overwrite
from tallyhouse.warehouse.facts import CLUSTER_COLUMNS, sales_fact, write_clustered_fact
from tallyhouse.warehouse.staging import stage_invoice_lines
from tests.helpers import assert_tables_equal, expected_result, write_tables
from tests.volumes import SALES_LINES, recorded_stages

PRICES = (2.5, 0.005, -1.125, 0.123456789, None, float("nan"), 19.99)


@pytest.mark.usefixtures("as_if_large")
def test_clustering_narrow_rows_reduces_shuffle_and_preserves_rows_and_order(
    spark, tmp_path
):
    raw_lines = [
        {**line, "customer_id": n if n % 5 else None, "price": PRICES[n % 7]}
        for n, line in enumerate(SALES_LINES)
    ]
    data_dir = write_tables(tmp_path / "data", {"invoice_lines": raw_lines})
    staged_df = stage_invoice_lines(spark, data_dir)
    with recorded_stages(spark) as wide_stages:
        overwrite(
            sales_fact(staged_df, lambda df: cluster_rows(df, CLUSTER_COLUMNS)),
            str(tmp_path / "whole"),
        )
    with recorded_stages(spark) as narrow_stages:
        fact_df = write_clustered_fact(staged_df, str(tmp_path / "fact"))

    assert_tables_equal(fact_df, expected_result(data_dir, "fct_sales"))
    stored_table = pa.concat_tables(
        pq.read_table(path) for path in sorted((tmp_path / "fact").glob("part-*"))
    )
    keys = list(zip(*[stored_table[name].to_pylist() for name in CLUSTER_COLUMNS]))
    assert keys == sorted(keys)
    wide_bytes, narrow_bytes = (
        sum(stage.shuffleWriteBytes() for stage in stages)
        for stages in (wide_stages, narrow_stages)
    )
    assert narrow_bytes < 0.8 * wide_bytes
