"""Test that item pairs are generated and counted within the same task."""

from tallyhouse.operators import itemsets
from tallyhouse.sources.scratch import materialize
from tests.volumes import recorded_stages


def test_infrequent_pairs_are_not_shuffled_and_tasks_scale_with_pair_count(
    spark, monkeypatch
):
    """Use lines in a finite plane to build 961 baskets of 31 items in which no item pair occurs twice."""
    plane_df = spark.range(31**3).selectExpr("id div 31 AS basket", "id % 31 AS x")
    basket_items_df = materialize(
        plane_df.selectExpr(
            "basket", "x * 31 + (basket div 31 * x + basket) % 31 AS item"
        )
    )
    num_pairs, min_tasks = 961 * 31 * 30 // 2, 93
    monkeypatch.setattr(itemsets, "PAIRS_PER_TASK", num_pairs // min_tasks)
    with recorded_stages(spark) as stages:
        assert itemsets.frequent_pairs(basket_items_df, min_baskets=2).count() == 0
    assert max(stage.shuffleWriteRecords() for stage in stages) < num_pairs / 10
    assert max(stage.numCompleteTasks() for stage in stages) >= min_tasks
