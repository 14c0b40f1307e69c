"""Test that basket aggregation bounds the input size per task."""

from tallyhouse.analytics.baskets import basket_pairs
from tallyhouse.operators import partitions
from tests.helpers import assert_tables_equal, expected_result, write_tables
from tests.volumes import SALES_LINES, recorded_stages


def test_basket_task_count_scales_with_input_size(spark, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path, {"invoice_lines": SALES_LINES})
    min_tasks = 20
    file_size = (tmp_path / "invoice_lines.parquet").stat().st_size
    monkeypatch.setattr(partitions, "FILE_BYTES_PER_TASK", file_size // min_tasks)
    with recorded_stages(spark) as stages:
        assert_tables_equal(
            basket_pairs(spark, data_dir), expected_result(data_dir, "basket_pairs")
        )
    (aggregation_stage,) = [
        stage for stage in stages if stage.shuffleReadRecords() == len(SALES_LINES)
    ]
    assert aggregation_stage.numCompleteTasks() >= min_tasks
