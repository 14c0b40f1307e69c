"""Tests for sheet ingestion, storage layouts, versioned publishing and the database target."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import MagicMock, patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.errors import DataCheckError
from tallyhouse.session import build_session, run_concurrently, session_settings
from tallyhouse.sources import scratch, sinks
from tallyhouse.sources.csv_sheets import parse_lines, read_text_lines
from tallyhouse.sources.published import PublishedFolder
from tallyhouse.sources.sheets import conform
from tallyhouse.sources.targets import DatabaseTarget, Table
from tests.helpers import assert_tables_equal, frame, sorted_rows, table
from tests.odd_tables import HEADER


class TestSheets:
    def test_conform_normalizes_headers_and_types(self, spark):
        schema = (
            "`Till` int, ` Customer ID` double, Country string, Price double, InvoiceDate timestamp_ntz, "
            "Quantity int, Description string, StockCode int, Invoice bigint"
        )
        timestamp = datetime(2010, 3, 14, 2, 30)
        sheet_df = frame(
            spark,
            schema,
            [(4, float("nan"), " Brevania", 1.5, timestamp, 2, "", 10001, 500)],
        )
        assert sorted_rows(conform(sheet_df)) == [
            ("500", "10001", "", 2, timestamp, 1.5, None, " Brevania")
        ]

    def test_conform_raises_on_missing_source_column(self, spark):
        with pytest.raises(DataCheckError, match="no column for stockcode"):
            conform(frame(spark, "Invoice string", []))

    def test_malformed_csv_lines_have_reject_reasons(self, spark):
        # Synthetic lines, deliberately corrupted for this test.
        expected_reasons = {
            '1,2,"A, ""B""",3,2010-03-01 10:00:00,1.5,7.0,X': None,
            '1,2,"cut': "unpaired quote",
            "": "wrong number of fields",
            ",2,A,3,2010-03-01 10:00:00,1.5,7,X": "missing invoice",
            "1,2,A,3,2010-02-30 10:00:00,1.5,7,X": "malformed invoicedate",
            '1,2,A,3,2010-03-01 10:00:00,"1,5",7,X': "malformed price",
            HEADER: "malformed quantity",
        }
        numbered_lines = enumerate(
            ["\N{BYTE ORDER MARK}" + HEADER, *expected_reasons], 1
        )
        lines = [
            {"file_name": "a.csv", "line_no": line_no, "line_text": text}
            for line_no, text in numbered_lines
        ]
        parsed_df = parse_lines(table(spark, "export_lines", lines))
        assert sorted_rows(parsed_df, "line_no", "reason") == list(
            enumerate(expected_reasons.values(), 2)
        )

    def test_line_numbers_are_sequential_across_file_splits(self, spark, tmp_path):
        line_counts = {"large.csv": 700, "small.csv": 3}
        for name, count in line_counts.items():
            (tmp_path / name).write_bytes(
                "".join(
                    f"{name} {line_no}\r\n" for line_no in range(1, count + 1)
                ).encode()
            )
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
            lines = sorted_rows(read_text_lines(spark, str(tmp_path)))
        assert len(lines) == sum(line_counts.values())
        assert all(
            text == f"{Path(file).name} {line_no}" for file, line_no, text in lines
        )


class TestSinks:
    def test_overwrite_replaces_table_without_success_marker(self, spark, tmp_path):
        sinks.overwrite(spark.range(5), str(tmp_path))
        (tmp_path / "_SUCCESS").unlink()
        assert sorted_rows(sinks.overwrite(spark.range(1), str(tmp_path))) == [(0,)]

    @pytest.mark.parametrize("target", [".", "notes.txt"])
    def test_overwrite_rejects_non_table_path(self, spark, tmp_path, target):
        (tmp_path / "notes.txt").write_text("keep me")
        with pytest.raises(FileExistsError, match="notes.txt"):
            sinks.overwrite(spark.range(1), str(tmp_path / target))
        assert (tmp_path / "notes.txt").read_text() == "keep me"

    @pytest.mark.usefixtures("as_if_large")
    def test_clustering_writes_non_overlapping_files_and_splits_skewed_key(
        self, spark, tmp_path
    ):
        skewed_df = spark.range(8000, numPartitions=8).selectExpr(
            "IF(id % 2 = 0, 50, id % 100) AS day"
        )
        sinks.overwrite(sinks.cluster_rows(skewed_df, ["day"]), str(tmp_path))
        days_per_file = [
            pq.read_table(path)["day"].to_pylist()
            for path in sorted(tmp_path.glob("part-*"))
        ]
        days = [day for file_days in days_per_file for day in file_days]
        assert days == sorted(days)
        assert max(map(len, days_per_file)) < 2000

    def test_csv_round_trip_preserves_values_and_sort_order(self, spark, tmp_path):
        texts = [
            'TIN, 9"',
            " padded ",
            "CRÈME",
            "two\nlines",
            "back\\slash",
            "",
            None,
            "#1",
        ]
        rows = [
            (index, text, Decimal("-0.50"), date(2010, 3, 1))
            for index, text in enumerate(texts)
        ]
        rows.append((len(texts), "no figures", None, None))
        report_df = frame(
            spark, "place int, text string, amount decimal(38,2), day date", rows[::-1]
        )
        sinks.overwrite_csv_file(report_df.limit(1), str(tmp_path), "report", ["place"])
        path = sinks.overwrite_csv_file(report_df, str(tmp_path), "report", ["place"])
        assert [
            tuple(row)
            for row in sinks.read_csv_file(spark, path, report_df.schema).collect()
        ] == rows
        csv_lines = Path(path).read_text(encoding="utf-8").splitlines()
        assert (csv_lines[0], csv_lines[-1]) == (
            "place,text,amount,day",
            "8,no figures,,",
        )

    def test_register_table_rejects_name_registered_at_another_location(
        self, spark, tmp_path
    ):
        first_path = str(tmp_path / "first")
        second_path = str(tmp_path / "second")
        for path, row_count in ((first_path, 1), (first_path, 2)):
            sinks.overwrite(spark.range(row_count), path)
            sinks.register_table(spark, "named_once", path)
        sinks.overwrite(spark.range(3), second_path)
        with pytest.raises(ValueError, match="stored elsewhere"):
            sinks.register_table(spark, "named_once", second_path)
        assert spark.table("named_once").count() == 2


class TestPublishedFolder:
    @pytest.fixture
    def folder(self, spark, tmp_path):
        folder = PublishedFolder(spark, str(tmp_path))
        with folder.change() as draft:
            draft.put("numbers", spark.range(1))
        return folder

    def test_readers_have_snapshot_isolation(self, spark, folder):
        snapshot_df = folder.current().read("numbers")
        with folder.change() as draft:
            draft.put("numbers", spark.range(2))
            assert folder.current().read("numbers").count() == 1
        assert (snapshot_df.count(), folder.current().read("numbers").count()) == (1, 2)
        (retired_dir,) = folder.retired_folders()
        assert all(retired_dir in file for file in snapshot_df.inputFiles())

    def test_failed_change_is_rolled_back(self, spark, folder):
        before = folder.current()
        with pytest.raises(KeyboardInterrupt), folder.change() as draft:
            draft.put("numbers", spark.range(2))
            raise KeyboardInterrupt
        assert folder.current() == before
        assert folder.retired_folders() == []

    def test_second_concurrent_commit_fails(self, folder):
        with pytest.raises(FileExistsError), folder.change() as slow_draft:
            slow_draft.notes["by"] = "slower"
            with folder.change() as fast_draft:
                fast_draft.notes["by"] = "faster"
        assert folder.current().notes == {"by": "faster"}

    def test_current_returns_latest_version(self, folder):
        for version in range(2, 20):
            with folder.change() as draft:
                draft.notes["number"] = version
            assert folder.current().number == version

    def test_read_raises_on_unknown_part(self, folder):
        with pytest.raises(FileNotFoundError, match="letters"):
            folder.current().read("letters")


class TestScratch:
    @staticmethod
    def session_on(master, **settings):
        session = MagicMock()
        session.conf = settings
        session.sparkContext.master = master
        session.sparkContext.getCheckpointDir.return_value = None
        return session

    def test_uses_configured_checkpoint_dir(self):
        session = self.session_on("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
        assert scratch.get_checkpoint_dir(session) == "hdfs:///shared"

    def test_cluster_does_not_fall_back_to_local_checkpoint_dir(self):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            scratch.get_checkpoint_dir(self.session_on("yarn"))

    def test_materialize_writes_to_checkpoint_dir(self, spark):
        materialized_df = scratch.materialize(spark.range(3))
        assert_tables_equal(materialized_df, spark.range(3))
        assert all(
            urlparse(scratch.get_checkpoint_dir(spark)).path in file
            for file in materialized_df.inputFiles()
        )

    def test_step_cleans_up_intermediates_across_threads_and_keeps_result_until_released(
        self, spark
    ):
        def get_input_paths(df):
            return [Path(urlparse(file).path) for file in df.inputFiles()]

        def run_step():
            (inner_df,) = run_concurrently(
                spark, {"inner": lambda: scratch.materialize(spark.range(3))}
            ).values()
            intermediate_files.extend(get_input_paths(inner_df))
            return inner_df

        intermediate_files = []
        result_df = scratch.materialize_step(spark, run_step)
        assert intermediate_files and not any(map(Path.exists, intermediate_files))
        assert_tables_equal(result_df, spark.range(3))
        scratch.release(result_df, spark.range(1))
        assert not any(map(Path.exists, get_input_paths(result_df)))


class TestSession:
    def test_session_settings_are_restored_on_exit(self, spark):
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": "3", "spark.tallyhouse.unset": "x"}
        ):
            assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.tallyhouse.unset", None) is None

    def test_existing_config_overrides_tuning_defaults(self, spark):
        conf = build_session().conf
        assert conf.get("spark.sql.session.timeZone") == "America/New_York"
        assert conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"

    def test_run_concurrently_waits_for_all_actions_before_raising(self, spark):
        results = []
        with pytest.raises(ZeroDivisionError):
            run_concurrently(
                spark,
                {
                    "fails": lambda: 1 / 0,
                    "slow": lambda: results.append(spark.range(9).count()),
                },
            )
        assert results == [9]


class TestDatabaseTarget:
    """JDBC calls are mocked, so no database is started. The URL is a placeholder."""

    URL = "jdbc:example://nowhere/star"
    TABLES = (
        Table(
            "parent",
            {"parent_key": "bigint", "code": "varchar(5)"},
            nullable=["code"],
            natural_key=["code"],
        ),
        Table(
            "child",
            {"child_key": "bigint", "parent_key": "bigint"},
            parents={"parent_key": "parent"},
        ),
    )

    @pytest.fixture
    def database(self):
        mock_db = MagicMock()
        mock_db.query.return_value.first.return_value = [2]
        with (
            patch.object(DataFrameWriter, "jdbc", mock_db.write),
            patch.object(DatabaseTarget, "query", mock_db.query),
            patch.object(DatabaseTarget, "connect", return_value=mock_db.connection),
        ):
            yield mock_db

    def load(self, spark):
        df = spark.range(2).selectExpr(
            "id AS parent_key", "id AS child_key", "string(id) AS code"
        )
        DatabaseTarget(spark, self.TABLES, self.URL).replace(
            {"parent": df, "child": df}
        )

    def test_create_statements_include_constraints(self):
        assert [table_def.create_statement() for table_def in self.TABLES] == [
            "CREATE TABLE IF NOT EXISTS parent (parent_key bigint NOT NULL, code varchar(5), "
            "PRIMARY KEY (parent_key), UNIQUE (code))",
            "CREATE TABLE IF NOT EXISTS child (child_key bigint NOT NULL, parent_key bigint NOT NULL, "
            "PRIMARY KEY (child_key), FOREIGN KEY (parent_key) REFERENCES parent (parent_key))",
        ]

    def test_stages_rows_in_batches_then_loads_in_one_transaction(
        self, spark, database
    ):
        self.load(spark)
        writes = [
            (call.args[1], call.kwargs["properties"]["batchsize"])
            for call in database.write.call_args_list
        ]
        assert writes == [("parent_incoming", "5000"), ("child_incoming", "5000")]
        statements = [
            call.args[0].split(" (")[0]
            for call in database.connection.createStatement().execute.mock_calls
        ]
        assert statements[2:5] == [
            "TRUNCATE TABLE parent, child",
            "INSERT INTO parent",
            "INSERT INTO child",
        ]
        database.connection.setAutoCommit.assert_called_once_with(False)
        database.connection.commit.assert_called_once()

    def test_failed_statement_rolls_back_load(self, spark, database):
        database.connection.createStatement().execute.side_effect = [
            None,
            None,
            None,
            OSError,
        ]
        with pytest.raises(OSError):
            self.load(spark)
        database.connection.rollback.assert_called_once()
        database.connection.commit.assert_not_called()

    def test_duplicate_rows_from_task_retry_abort_load(self, spark, database):
        database.query.return_value.first.return_value = [3]
        with pytest.raises(DataCheckError, match="rows sent for parent"):
            self.load(spark)
        database.connection.createStatement.assert_not_called()

    def test_repr_omits_jdbc_url(self, spark):
        assert self.URL not in repr(DatabaseTarget(spark, self.TABLES, self.URL))
