"""End-to-end CLI tests covering argument parsing, output tables and exit codes."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import catalog
from tallyhouse.cli import EXIT_CHECK_FAILED, EXIT_USAGE_ERROR, main
from tests.helpers import arrow_table, line, make_message, sorted_rows, write_tables
from tests.odd_tables import HEADER


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.fixture
def sheets(tmp_path):
    yearly_sheets = {
        "sheet_first_year": [line("1")],
        "sheet_second_year": [line("2", at="2011-03-01 10:00", quantity=3)],
    }
    return write_tables(tmp_path / "sheets", yearly_sheets)


def test_job_parameters_map_to_cli_options(run, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", {"invoice_lines": [line(at="2010-03-01 10:00")]}
    )
    assert (
        run(
            "run",
            "mart_rfm",
            "--data",
            data_dir,
            "--as-of",
            "2010-03-11",
            "--output",
            tmp_path / "rfm",
        )
        == 0
    )
    assert sorted_rows(pq.read_table(tmp_path / "rfm"), "recency_days") == [(10,)]
    with pytest.raises(SystemExit):
        run(
            "run",
            "mart_rfm",
            "--data",
            data_dir,
            "--target",
            tmp_path / "keeps no tables",
        )


def test_builds_and_validates_warehouse_from_sheets(run, sheets, tmp_path, capsys):
    path_args = ["--data", tmp_path / "raw", "--target", tmp_path / "warehouse"]
    assert (
        run(
            "land",
            "--data",
            sheets,
            "--target",
            tmp_path / "raw" / "invoice_lines.parquet",
        )
        == 0
    )
    assert run("build", *path_args, "--last-day", "2010-12-31") == EXIT_CHECK_FAILED
    capsys.readouterr()
    assert (
        run("test", *path_args, "--violations", "fct_sales.date_key.relationships") == 0
    )
    assert "20110301" in capsys.readouterr().out
    assert run("build", *path_args) == 0


def test_reload_builds_queryable_star_schema_from_sheets(run, sheets, tmp_path):
    query_path = tmp_path / "yearly.sql"
    query_path.write_text(
        "SELECT year, sum(quantity) AS units FROM fact_sales JOIN dim_date USING (date_key) GROUP BY 1"
    )
    assert (
        run(
            "reload",
            "--data",
            sheets,
            "--target",
            tmp_path / "star",
            "--work",
            tmp_path / "work",
        )
        == 0
    )
    assert (
        run(
            "sql",
            query_path,
            "--target",
            tmp_path / "star",
            "--output",
            tmp_path / "yearly",
        )
        == 0
    )
    assert sorted_rows(pq.read_table(tmp_path / "yearly")) == [(2010, 1), (2011, 3)]


def test_reload_fails_validation_on_empty_input(run, empty_data, tmp_path):
    assert (
        run("reload", "--data", empty_data, "--target", tmp_path) == EXIT_CHECK_FAILED
    )


def test_rejects_target_directory_containing_inputs(run, sheets):
    assert run("land", "--data", sheets, "--target", sheets) == EXIT_USAGE_ERROR
    assert Path(sheets, "sheet_first_year.parquet").exists()


def test_land_csv_ingests_files_and_quarantines_malformed_rows(run, tmp_path):
    (tmp_path / "branch.csv").write_text(
        f"{HEADER}\n1,2,MUG,3,2010-03-01 10:00:00,1.5,7,Brevania\ncut\n"
    )
    assert (
        run("land-csv", "--files", tmp_path / "*.csv", "--target", tmp_path / "landed")
        == 0
    )
    assert sorted_rows(
        pq.read_table(tmp_path / "landed" / "raw"), "line_no", "quantity"
    ) == [(2, 3)]
    assert sorted_rows(
        pq.read_table(tmp_path / "landed" / "quarantine"), "line_no", "line_text"
    ) == [(3, "cut")]


def test_stream_processes_inbox_backlog(run, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        {"product_register": [{"product_key": 5, "stock_code": "10001"}]},
    )
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        arrow_table("invoice_feed", [make_message(1), make_message(1)]),
        tmp_path / "inbox" / "first.parquet",
    )
    path_args = [
        "--data",
        data_dir,
        "--inbox",
        tmp_path / "inbox",
        "--target",
        tmp_path / "live",
    ]
    assert run("stream", "fact-append", *path_args, "--output", tmp_path / "fact") == 0
    assert sorted_rows(
        pq.read_table(tmp_path / "fact"), "message_id", "product_key"
    ) == [(1, 5)]
