"""Tests that streaming jobs match their reference SQL regardless of arrival order or restarts."""

import random
from datetime import date, datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tallyhouse import catalog
from tallyhouse.sources import files
from tallyhouse.streaming.customers import SecondPurchaseCoupons
from tallyhouse.streaming.feed import (
    InvoiceTotals,
    stream_invoice_upsert,
    stream_quality_monitor,
)
from tallyhouse.streaming.jobs import StreamJob, read_stream
from tallyhouse.streaming.live import HourlyRevenue, QuickCancellations
from tests.helpers import (
    arrow_table,
    assert_tables_equal,
    run_duckdb_query,
    expected_result,
    line,
    make_message,
    sorted_rows,
    side_by_side,
    write_tables,
)
from tests.odd_tables import generate_edge_case_tables

SOURCES = {
    "stream_fact_append": "invoice_feed",
    "stream_invoice_upsert": "invoice_feed",
    "stream_quality_monitor": "invoice_feed",
    "stream_hourly_revenue": "invoice_feed",
    "stream_quick_cancellations": "invoice_feed",
    "stream_customer_rfm": "invoice_lines",
    "stream_second_purchase_coupons": "invoice_lines",
}
OUTPUT_TABLES = {
    "stream_invoice_upsert": "invoices",
    "stream_hourly_revenue": "hours",
    "stream_customer_rfm": "customers",
    "stream_second_purchase_coupons": "coupons",
}


def with_few_state_partitions(session):
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def session(spark):
    return with_few_state_partitions(spark.newSession())


def append_parquet_file(table_dir: Path, table_name: str, rows: list[dict]) -> None:
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def ingest_batch(job: StreamJob, rows: list[dict]) -> None:
    """Write `rows` to a new source file and run the job until all available input is processed."""
    append_parquet_file(Path(job.folder, "arrivals"), job.source_table, rows)
    job.run(read_stream(job.spark, job.path("arrivals"), job.source_table))


def remove_last_checkpoint_commit(target_dir: Path) -> None:
    """Simulate a crash after the last micro-batch wrote its output but before it was committed to the checkpoint."""
    for commits_dir in target_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def grown(spark, tmp_path_factory):
    """Run each job on one file of randomly ordered rows, simulate a crash, then append a second file and restart."""
    base_dir = tmp_path_factory.mktemp("streams")

    def run_with_restart(session, name):
        data_dir = base_dir / name / "data"
        target_dir = base_dir / name / "target"
        table_name = SOURCES[name]
        rows = generate_edge_case_tables()[table_name]
        job = catalog.jobs()[name]
        random.Random(1).shuffle(rows)
        append_parquet_file(
            data_dir / "product_register.parquet",
            "product_register",
            generate_edge_case_tables()["product_register"],
        )
        append_parquet_file(data_dir / f"{table_name}.parquet", table_name, rows[:333])
        job(with_few_state_partitions(session), str(data_dir), str(target_dir))
        remove_last_checkpoint_commit(target_dir)
        append_parquet_file(data_dir / f"{table_name}.parquet", table_name, rows[333:])
        return job(session, str(data_dir), str(target_dir)), target_dir

    with side_by_side(
        spark, run_with_restart, [(name,) for name in SOURCES]
    ) as futures:
        yield lambda name: futures[name,].result()


@pytest.mark.parametrize("name", SOURCES)
def test_crash_recovery_with_new_rows_matches_full_recompute(grown, odd_data, name):
    result_df, target_dir = grown(name)
    assert_tables_equal(result_df, expected_result(odd_data, name))
    assert len(list(target_dir.glob("checkpoints/*/commits/[0-9]*"))) >= 4


@pytest.mark.parametrize("name", OUTPUT_TABLES)
def test_published_table_is_plain_parquet(grown, odd_data, spark, name):
    _, target_dir = grown(name)
    assert_tables_equal(
        spark.read.parquet(str(target_dir / OUTPUT_TABLES[name])),
        expected_result(odd_data, name),
    )


def test_late_messages_appear_in_side_output_exactly_once(grown, odd_data, spark):
    sql = "SELECT DISTINCT message_id FROM invoice_feed WHERE revision = 1 AND sent_at > invoicedate + INTERVAL 3 DAY"
    job = HourlyRevenue(spark, str(grown("stream_hourly_revenue")[1]))
    assert_tables_equal(
        job.late_messages().select("message_id"), run_duckdb_query(odd_data, sql)
    )


def test_rewritten_file_ingests_only_new_rows_after_interruption(session, tmp_path):
    def run_and_get_counts():
        daily_df = stream_quality_monitor(
            session, str(tmp_path / "a folder"), str(tmp_path / "target")
        )
        return sorted_rows(daily_df, "deliveries", "messages")

    write_tables(tmp_path / "a folder", {"invoice_feed": [make_message(1)]})
    assert run_and_get_counts() == run_and_get_counts() == [(1, 1)]
    write_tables(
        tmp_path / "a folder",
        {"invoice_feed": [make_message(1), make_message(1), make_message(2)]},
    )
    with patch.object(files, "rename", side_effect=KeyboardInterrupt), pytest.raises(
        KeyboardInterrupt
    ):
        run_and_get_counts()
    assert run_and_get_counts() == [(3, 2)]


def test_stream_starts_from_empty_source_directory(session, tmp_path):
    table_dir = tmp_path / "invoice_feed.parquet"
    job_dirs = (str(tmp_path), str(tmp_path / "target"))
    table_dir.mkdir()
    assert sorted_rows(stream_invoice_upsert(session, *job_dirs)) == []
    append_parquet_file(table_dir, "invoice_feed", [make_message(1)])
    assert sorted_rows(
        stream_invoice_upsert(session, *job_dirs), "invoice_no", "line_count"
    ) == [("100", 1)]


def test_late_arriving_lines_update_and_retract_coupons(session, tmp_path):
    job = SecondPurchaseCoupons(session, str(tmp_path))
    ingest_batch(
        job,
        [
            line(str(customer), at="2010-03-10 10:00", customer_id=customer)
            for customer in (1, 2, 3)
        ],
    )
    assert sorted_rows(job.result()) == []

    earlier_order = line("0", at="2010-03-01 10:00", customer_id=1)
    second_order = line("9", at="2010-03-13 23:00", customer_id=2)
    ingest_batch(job, [earlier_order, second_order])
    assert sorted_rows(job.result()) == [
        (1, "0", date(2010, 3, 1), date(2010, 3, 4), date(2010, 3, 8)),
        (3, "3", date(2010, 3, 10), date(2010, 3, 13), date(2010, 3, 17)),
    ]


def test_far_future_timestamp_does_not_drop_subsequent_messages(session, tmp_path):
    job = HourlyRevenue(session, str(tmp_path))
    first_message = make_message(1, at="2011-06-01 10:30")
    ingest_batch(
        job,
        [
            first_message,
            make_message(2, at="2011-06-01 10:30", sent="2099-01-01 00:00"),
        ],
    )
    ingest_batch(job, [first_message, make_message(3, at="2011-06-01 10:40")])
    assert sorted_rows(job.result()) == [(datetime(2011, 6, 1, 10), 2, 1, 5)]


def test_early_arriving_cancellation_matches_sales_across_months_within_join_window(
    session, tmp_path
):
    job = QuickCancellations(session, str(tmp_path))
    cancellation = make_message(
        1, invoice="C1", quantity=-1, at="2011-07-10 10:00", sent="2011-06-01 10:00"
    )
    ingest_batch(job, [cancellation])
    sale_times = [
        "2011-06-26 09:59:59",
        "2011-06-26 10:00",
        "2011-07-10 10:00",
        "2011-07-10 10:00:01",
    ]
    ingest_batch(
        job,
        [
            cancellation,
            *[
                make_message(message_id, at=ts)
                for message_id, ts in enumerate(sale_times, 2)
            ],
        ],
    )
    assert sorted_rows(job.result(), "sale_message_id", "minutes_between") == [
        (3, 336 * 60),
        (4, 0),
    ]


def test_running_job_publishes_only_at_configured_batch_interval(session, tmp_path):
    job = InvoiceTotals(session, str(tmp_path))
    for message_id in range(3):
        append_parquet_file(
            tmp_path / "arrivals", "invoice_feed", [make_message(message_id)]
        )
    with patch.object(InvoiceTotals, "publish_every", 2):
        (query,) = job.start(
            read_stream(session, job.path("arrivals"), "invoice_feed", 1),
            availableNow=True,
        )
        query.awaitTermination()
    assert (
        sorted_rows(job.result(), "line_count"),
        sorted_rows(job.current(), "line_count"),
    ) == ([(2,)], [(3,)])
