"""Tests for raw data landing and star schema reloads, including the state after reruns, failures and interruptions."""

import logging
from dataclasses import replace
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.errors import DataCheckError
from tallyhouse.legacy.facts import FailedLookups, legacy_fact_lookup
from tallyhouse.legacy.reports import top_products
from tallyhouse.legacy.star import DATABASE_URL_SETTING, resolve_star_target
from tallyhouse.plans import landing
from tallyhouse.plans.exports import dashboard_csv_exports
from tallyhouse.plans.retries import RetryPolicy
from tallyhouse.plans.staged_reload import STAGES, RunInterrupted, StagedReload
from tallyhouse.plans.star_reload import (
    ReloadReport,
    denormalize_fact,
    reload_star,
    star_full_reload,
)
from tallyhouse.plans.star_reports import star_tests
from tallyhouse.session import session_settings
from tallyhouse.sources.targets import DatabaseTarget, FolderTarget
from tests.helpers import (
    assert_tables_equal,
    run_duckdb_query,
    expected_result,
    line,
    raw,
    sorted_rows,
    write_tables,
)


def assert_fact_matches_star_schema(data_dir, fact_df):
    actual = fact_df.toArrow()
    assert_tables_equal(
        actual.drop_columns("sales_key"),
        expected_result(data_dir, "star_rows_without_sales_key"),
    )
    assert len(set(actual["sales_key"].to_pylist()) - {None}) == actual.num_rows


class TestLanding:
    def test_rerun_overwrites_raw_table(
        self, spark, small_data, odd_data, tmp_path, caplog
    ):
        landing.land_raw_sheets(spark, small_data, str(tmp_path))
        caplog.clear()
        with caplog.at_level(logging.INFO, "tallyhouse"):
            landing.land_raw_sheets(spark, odd_data, str(tmp_path))
        assert_tables_equal(
            spark.table(landing.RAW_VIEW), expected_result(odd_data, "land_raw_sheets")
        )
        assert [message.split(":")[0] for message in caplog.messages] == [
            "Year 2009-2010",
            "Year 2010-2011",
        ]

    def test_every_csv_line_is_landed_or_quarantined_with_raw_text(
        self, spark, odd_data, tmp_path
    ):
        landing.land_csv_exports(spark, odd_data, str(tmp_path))
        landed = sorted_rows(
            spark.read.parquet(str(tmp_path / "raw")), "file_name", "line_no"
        )
        rejected = sorted_rows(
            spark.read.parquet(str(tmp_path / "quarantine")),
            "file_name",
            "line_no",
            "line_text",
        )
        source_rows = sorted_rows(
            run_duckdb_query(odd_data, "FROM export_lines WHERE line_no > 1")
        )
        assert landed
        assert rejected == [row for row in source_rows if row[:2] not in landed]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Load a star schema twice, the second time from a duplicated sale, a guest postage line and an invalid line."""
    lines = [
        line("1", quantity=8, price=0.125),
        line("1", quantity=8, price=0.125, source_sheet="Year 2010-2011"),
        line("2", "POST", at="2010-03-03 10:00", customer_id=None, country=None),
        line("3", stockcode=None, quantity=2**31),
    ]
    star_dir = tmp_path_factory.mktemp("star")
    target = resolve_star_target(spark, str(star_dir))
    quarantine_dir = str(star_dir / "quarantine")
    reload_star(
        raw(spark, line("9", "99999"), line("9", price=None)), target, quarantine_dir
    )
    report = reload_star(raw(spark, *lines), target, quarantine_dir)
    return SimpleNamespace(
        star=target,
        quarantine=quarantine_dir,
        report=report,
        folder=str(star_dir),
        fit_lines=lines[:3],
    )


class TestFullReload:
    def test_report_counts_all_lines_from_latest_load_only(self, loaded):
        row_counts = {
            "dim_date": 3,
            "dim_product": 2,
            "dim_customer": 2,
            "fact_sales": 2,
        }
        assert loaded.report == ReloadReport(1, 1, FailedLookups(0, 0), row_counts)

    def test_revenue_uses_unrounded_prices_and_guests_map_to_unknown_member(
        self, loaded
    ):
        fact_rows = sorted_rows(
            denormalize_fact(loaded.star.read()),
            "invoice_no",
            "customer_key",
            "unit_price",
            "revenue",
        )
        assert fact_rows == [
            ("1", 1, Decimal("0.13"), Decimal("1.00")),
            ("2", -1, Decimal("2.50"), Decimal("2.50")),
        ]

    def test_quarantine_lists_all_rule_violations(self, spark, loaded):
        rejected = sorted_rows(
            spark.read.parquet(loaded.quarantine), "invoice_no", "broken_rules"
        )
        assert rejected == [("3", ["not_null:stock_code", "range:quantity"])]

    def test_failed_fact_write_preserves_all_existing_tables(self, loaded):
        target = loaded.star
        tables = {name: df.limit(1) for name, df in target.read().items()}
        tables["fact_sales"] = tables["fact_sales"].withColumn(
            "quantity", F.raise_error("made to fail")
        )
        with pytest.raises(PySparkException, match="made to fail"):
            target.replace(tables)
        assert {
            name: df.count() for name, df in target.read().items()
        } == loaded.report.rows_loaded

    @pytest.mark.parametrize(
        "lines", [[], [line("8", stockcode=None)]], ids=["empty", "rejected"]
    )
    def test_source_without_valid_lines_preserves_target_and_quarantine(
        self, spark, loaded, lines
    ):
        with pytest.raises(DataCheckError, match="would be empty"):
            reload_star(raw(spark, *lines), loaded.star, loaded.quarantine)
        assert loaded.star.read()["fact_sales"].count() == 2
        assert sorted_rows(spark.read.parquet(loaded.quarantine), "invoice_no") == [
            ("3",)
        ]

    def test_tables_that_fail_validation_are_not_published(self, loaded):
        tables = {name: df.limit(1) for name, df in loaded.star.read().items()}
        with pytest.raises(DataCheckError):
            loaded.star.replace(tables, check=Mock(side_effect=DataCheckError))
        assert loaded.star.read()["fact_sales"].count() == 2

    @pytest.mark.parametrize("job", [top_products, dashboard_csv_exports])
    def test_reports_from_star_schema_and_raw_data_match(
        self, spark, loaded, tmp_path, job
    ):
        expected = job(
            spark, write_tables(tmp_path, {"invoice_lines": loaded.fit_lines})
        )
        assert_tables_equal(job(spark, "no such folder", star=loaded.folder), expected)

    def test_quality_checks_detect_orphans_nulls_and_duplicate_keys(
        self, spark, loaded, tmp_path
    ):
        tables = loaded.star.read()
        tables["dim_product"] = tables["dim_product"].filter("stock_code <> 'POST'")
        tables["dim_customer"] = tables["dim_customer"].union(
            tables["dim_customer"].filter("customer_key = 1")
        )
        tables["fact_sales"] = tables["fact_sales"].withColumn(
            "quantity", F.nullif("quantity", F.lit(8))
        )
        resolve_star_target(spark, str(tmp_path)).replace(tables)
        failed_df = star_tests(spark, "no such folder", str(tmp_path)).filter(
            "NOT passed"
        )
        assert sorted_rows(failed_df, "model", "test", "failures") == [
            ("dim_customer", "unique", 1),
            ("dim_customer", "unique", 1),
            ("fact_sales", "not_null", 1),
            ("fact_sales", "relationships", 1),
        ]

    def test_dry_run_builds_star_schema_without_using_configured_database(
        self, spark, small_data
    ):
        # Dummy JDBC URL.
        with session_settings(
            spark, {DATABASE_URL_SETTING: "jdbc:example://nowhere/star"}
        ):
            assert_fact_matches_star_schema(
                small_data, star_full_reload(spark, small_data)
            )

    @pytest.mark.usefixtures("as_if_large")
    def test_builds_star_schema_from_edge_case_data(self, spark, odd_data):
        assert_fact_matches_star_schema(odd_data, star_full_reload(spark, odd_data))

    def test_configured_database_overrides_folder_target(self, spark):
        assert isinstance(resolve_star_target(spark, "anywhere"), FolderTarget)
        # Dummy JDBC URL.
        with session_settings(
            spark, {DATABASE_URL_SETTING: "jdbc:example://nowhere/star"}
        ):
            assert isinstance(resolve_star_target(spark, "anywhere"), DatabaseTarget)

    def test_failed_lookup_counts_exclude_guests(self, spark, tmp_path, caplog):
        lines = [
            line("1"),
            line("2", customer_id=None),
            line("3", "new", country="Elsewhere"),
            line("4", None),
        ]
        tables = {
            "invoice_lines": lines,
            "product_register": [{"product_key": 5, "stock_code": "10001"}],
            "customer_register": [
                {"customer_key": 9, "customer_id": "7", "country": "Brevania"}
            ],
        }
        with caplog.at_level(logging.INFO, "tallyhouse"):
            fact_df = legacy_fact_lookup(spark, write_tables(tmp_path, tables))
        keys = sorted_rows(fact_df, "invoice_no", "product_key", "customer_key")
        assert keys == [("1", 5, 9), ("2", 5, -1), ("3", None, -1), ("4", None, 9)]
        assert caplog.messages == ["failed lookups: 2 products, 1 customers"]


class TestStagedReload:
    @staticmethod
    def staged(spark, data_dir, base_dir, **options):
        return StagedReload(
            spark,
            data_dir,
            str(base_dir / "work"),
            resolve_star_target(spark, str(base_dir)),
            **options
        )

    def test_resumes_and_publishes_after_interruption_in_every_stage(
        self, spark, odd_data, tmp_path
    ):
        attempts = []

        def interrupt_first_attempt(stage):
            attempts.append(stage)
            if attempts.count(stage) == 1:
                raise RunInterrupted

        reload = self.staged(
            spark, odd_data, tmp_path, before_finish=interrupt_first_attempt
        )
        for _ in STAGES:
            with pytest.raises(RunInterrupted):
                reload.resume()
        reload.resume()
        assert attempts == [stage for stage in STAGES for _ in range(2)]
        assert reload.finished() == {stage: run for run, stage in enumerate(STAGES, 2)}
        assert reload.work.retired_folders() == []
        assert_fact_matches_star_schema(
            odd_data, denormalize_fact(reload.target.read())
        )

        reload_without_source = replace(reload, data_dir=str(tmp_path / "nothing"))
        reload_without_source.run_stages("build_fact")
        assert list(reload.finished()) == list(STAGES[:4])

    def test_stage_requires_completed_upstream_stages(self, spark, odd_data, tmp_path):
        with pytest.raises(ValueError, match="before extract"):
            self.staged(spark, odd_data, tmp_path).run_stages("build_fact")

    def test_failed_stage_is_retried_within_same_run(self, spark, odd_data, tmp_path):
        reload = self.staged(
            spark,
            odd_data,
            tmp_path,
            before_finish=Mock(side_effect=[OSError, OSError, None]),
        )
        reload.run_stages("extract")
        assert reload.finished() == {"extract": 1}
        assert len(list(Path(reload.work_folder, "data").iterdir())) == 1

    def test_empty_fact_table_fails_validation(self, spark, empty_data, tmp_path):
        reload = self.staged(spark, empty_data, tmp_path)
        with pytest.raises(DataCheckError, match="empty"):
            reload.resume()
        assert list(reload.finished()) == list(STAGES[:-1])


class TestRetries:
    def test_raises_after_three_failed_attempts(self):
        step = Mock(side_effect=OSError)
        with pytest.raises(OSError):
            RetryPolicy().run("step", step)
        assert step.call_count == 3

    def test_keyboard_interrupt_is_not_retried(self):
        step = Mock(side_effect=KeyboardInterrupt)
        with pytest.raises(KeyboardInterrupt):
            RetryPolicy().run("step", step)
        assert step.call_count == 1
