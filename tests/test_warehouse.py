"""Tests for the hash-keyed warehouse and its data quality checks, using a dataset small enough to verify by hand."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.analytics.dashboard import dashboard_kpis, revenue_by_country
from tallyhouse.errors import DataCheckError
from tallyhouse.plans.documentation import warehouse_dictionary
from tallyhouse.plans.panels import dashboard_from_marts
from tallyhouse.plans.star_reports import star_tests
from tallyhouse.plans.warehouse import STAGING_VIEW, TABLES, Warehouse, warehouse_tests
from tallyhouse.quality import checks
from tallyhouse.warehouse.facts import read_fact_between, write_partitioned_fact
from tallyhouse.warehouse.staging import stage
from tests.helpers import (
    assert_tables_equal,
    frame,
    line,
    raw,
    sorted_rows,
    write_tables,
)

LINES = [
    line("1", quantity=4, at="2010-01-31 10:00", customer_id=1),
    line("2", quantity=8, at="2010-01-05 10:00", customer_id=2),
    line("3", quantity=12, at="2010-01-06 10:00", customer_id=3),
    line("4", quantity=6, at="2010-02-01 10:00", customer_id=1),
    line("4", "POST", at="2010-02-01 10:00", customer_id=1),
    line("5", quantity=2, at="2010-02-02 10:00", customer_id=None),
    line("C6", quantity=-8, at="2010-03-01 10:00", customer_id=2),
    line("7", None, quantity=12, at="2010-04-01 10:00", customer_id=3),
    line("8", price=None, at="2010-05-01 10:00", customer_id=4),
]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("warehouse")
    data_dir = write_tables(base_dir / "data", {"invoice_lines": LINES})
    dwh = Warehouse(
        spark,
        data_dir,
        str(base_dir / "target"),
        date(2010, 1, 1),
        date(2010, 4, 30),
        date(2010, 5, 2),
    )
    dwh.build()
    return dwh


@pytest.fixture(scope="module")
def models(warehouse):
    return {name: model.toArrow() for name, model in warehouse.models().items()}


def test_tables_are_materialized_and_staging_is_temp_view(spark, warehouse):
    assert sorted(path.name for path in Path(warehouse.target).iterdir()) == sorted(
        TABLES
    )
    assert spark.catalog.getTable(STAGING_VIEW).isTemporary


def test_mom_growth_uses_previous_month_with_sales(models):
    assert sorted_rows(
        models["mart_monthly_revenue"], "year_month", "revenue", "mom_growth_pct"
    ) == [
        ("2010-01", 60, None),
        ("2010-02", 20, Decimal("-66.67")),
        ("2010-04", 30, 50),
        ("2010-05", None, None),
    ]


def test_rfm_scores_use_only_sales(models):
    rfm_rows = sorted_rows(
        models["mart_rfm"],
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "m_score",
    )
    assert rfm_rows == [
        (1, 1, None, 4, 1),
        (31, 2, 60, 3, 4),
        (90, 2, 25, 2, 3),
        (117, 1, 20, 1, 2),
    ]


def test_cohort_retention_uses_calendar_months(models):
    assert sorted_rows(models["mart_cohort_retention"]) == [
        (date(2010, 1, 1), 0, 3, 3, 100),
        (date(2010, 1, 1), 1, 1, 3, Decimal("33.3")),
        (date(2010, 1, 1), 3, 1, 3, Decimal("33.3")),
        (date(2010, 5, 1), 0, 1, 1, 100),
    ]


def test_sales_mart_keeps_guests_and_drops_orphaned_facts(models):
    countries = dict(sorted_rows(models["mart_sales"], "invoice_no", "country"))
    assert countries == {
        **dict.fromkeys(["1", "2", "3", "4", "C6"], "Brevania"),
        "5": "Unknown",
    }


def test_data_quality_checks_report_violations_without_rebuilding(spark, warehouse):
    files_before = sorted(Path(warehouse.target).rglob("part-*"))
    results = sorted_rows(warehouse_tests(spark, warehouse.data_dir, warehouse.target))
    assert len(results) == 24
    assert [row[:4] for row in results if not row[4]] == [
        ("fct_sales", "date_key", "relationships", 1),
        ("fct_sales", "product_key", "relationships", 1),
        ("stage_invoice_lines", "revenue", "not_null", 1),
    ]
    assert sorted_rows(
        warehouse.violations("fct_sales.product_key.relationships"), "invoice_no"
    ) == [("7",)]
    assert sorted(Path(warehouse.target).rglob("part-*")) == files_before


def test_registered_tables_are_queryable_with_sql(spark, warehouse):
    warehouse.register("trial")
    assert (
        spark.sql(
            "SELECT count(*) FROM trial.fct_sales JOIN trial.dim_date USING (date_key)"
        ).first()[0]
        == 8
    )


def test_data_dictionary_describes_every_stored_column(spark, warehouse, models):
    data_dictionary = warehouse_dictionary(
        spark, warehouse.data_dir, warehouse.target
    ).toArrow()
    assert sorted_rows(
        data_dictionary, "model", "position", "column_name", "row_count", "null_count"
    ) == [
        (name, position, column, model.num_rows, model[column].null_count)
        for name, model in sorted(models.items())
        for position, column in enumerate(model.column_names, 1)
    ]
    column_ranges = sorted_rows(
        data_dictionary, "model", "column_name", "data_type", "smallest", "largest"
    )
    assert ("fct_sales", "quantity", "bigint", "-8", "12") in column_ranges
    assert data_dictionary["meaning"].null_count == 0


@pytest.mark.parametrize("job", [dashboard_kpis, revenue_by_country])
def test_warehouse_metrics_match_raw_data_metrics(spark, warehouse, job):
    assert_tables_equal(
        job(spark, "no such folder", warehouse=warehouse.target),
        job(spark, warehouse.data_dir),
    )


def test_dashboard_reads_only_marts_and_overwrites_existing_panels(
    spark, warehouse, tmp_path
):
    spark.range(1).write.parquet(str(tmp_path / "panels"))
    metrics = sorted_rows(
        dashboard_from_marts(
            spark, "no such folder", warehouse.target, str(tmp_path / "panels")
        )
    )
    assert [row for row in metrics if row[0] in ("kpi", "country", "product")] == [
        ("country", "Brevania", Decimal("57.50")),
        ("country", "Unknown", 5),
        ("kpi", "avg_order_value", Decimal("10.42")),
        ("kpi", "customers", 3),
        ("kpi", "net_revenue", Decimal("62.50")),
        ("kpi", "return_rate", 25),
        ("product", "10001", 80),
    ]
    assert {
        ("month", "2010-05", 0),
        ("cohort", "2010-01-01/3", Decimal("33.30")),
    } <= set(metrics)
    assert sum(amount for panel, _, amount in metrics if panel == "segment") == 105


def test_date_range_read_prunes_partitions(spark, tmp_path):
    write_partitioned_fact(
        stage(raw(spark, line("9", at="2009-01-01 10:00"))), str(tmp_path)
    )
    write_partitioned_fact(stage(raw(spark, *LINES)), str(tmp_path))
    assert not (tmp_path / "invoice_date=2009-01-01").exists()
    for file in tmp_path.glob("invoice_date=2010-0[1345]*/part-*"):
        # Corrupt the out-of-range partitions so the read fails unless they are pruned.
        file.write_text("not Parquet")
    february_df = read_fact_between(
        spark, str(tmp_path), date(2010, 2, 1), date(2010, 2, 2)
    )
    assert sorted_rows(february_df, "invoice_no") == [("4",), ("4",), ("5",)]


def test_failure_count_matches_violation_rows_for_each_check_type(spark):
    tables = {
        "child": frame(
            spark,
            "key string",
            [("a",), ("a",), ("x",), ("x",), ("x",), ("y",), (None,), (None,)],
        ),
        "parent": frame(spark, "key string", [("a",), ("a",), (None,)]),
    }
    failures = {
        checks.not_null("child", "key"): 2,
        checks.unique("child", "key"): 2,
        checks.accepted_values("child", "key", ["a", "y"]): 1,
        checks.relationships("child", "key", "parent"): 4,
        checks.relationships("parent", "key", "child"): 0,
        checks.same_row_count("child", "parent"): 1,
    }
    results_df = checks.run_tests(list(failures), tables)
    expected = [
        (check.model, check.column_name, check.test, count, count == 0)
        for check, count in failures.items()
    ]
    assert sorted_rows(results_df) == sorted(expected)
    assert {check: check.violations(tables).count() for check in failures} == failures
    with pytest.raises(DataCheckError, match=r"child.key.relationships \(4\)"):
        checks.require_passed(results_df)


def test_star_schema_satisfies_constraints_on_edge_case_data(spark, odd_data):
    results = sorted_rows(star_tests(spark, odd_data), "test", "failures")
    assert set(results) == {("not_null", 0), ("unique", 0), ("relationships", 0)}
