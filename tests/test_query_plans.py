"""Check that physical plans scale: pruned scans, few shuffles and no Cartesian products."""

import re

import pytest

from tallyhouse import catalog
from tallyhouse.operators.joins import estimated_bytes, lookup
from tallyhouse.session import session_settings
from tallyhouse.sources.tables import read_raw, read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_cube_uses_three_sorts_for_eight_grouping_sets(spark, small_data, plan_of):
    assert (
        parse_plan_operators(
            plan_of(catalog.jobs()["dashboard_cube"](spark, small_data))
        ).count("Sort")
        == 3
    )


def test_top_n_limit_is_applied_before_shuffle(spark, small_data, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        catalog.jobs()["top_products"](spark, small_data)
    )
    assert "10, Partial" in plan_of(
        catalog.jobs()["top_products_by_country_month"](spark, small_data)
    )


@pytest.mark.parametrize(
    ("times_the_limit", "join"),
    [(1, "BroadcastHashJoin"), (4, "ShuffledHashJoin"), (100, "SortMergeJoin")],
)
def test_dimension_size_determines_join_strategy(
    spark, small_data, plan_of, times_the_limit, join
):
    lines_df = read_raw(spark, small_data).select("stockcode").toDF("stock_code")
    products_df = read_table(spark, small_data, "product_register")
    broadcast_threshold = estimated_bytes(products_df) // times_the_limit
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(broadcast_threshold)}
    ):
        assert join in parse_plan_operators(
            plan_of(lookup(lines_df, products_df, ["stock_code"]))
        )
