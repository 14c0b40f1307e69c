"""Command-line interface."""

import argparse
import inspect
import logging
import posixpath
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import catalog
from tallyhouse.errors import DataCheckError
from tallyhouse.legacy.star import resolve_star_target
from tallyhouse.period import AS_OF, CALENDAR_END, CALENDAR_START
from tallyhouse.plans.landing import land_sheets, land_text_lines
from tallyhouse.plans.retries import RetryPolicy
from tallyhouse.plans.staged_reload import STAGES, StagedReload
from tallyhouse.plans.star_reload import reload_from_sheets
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.quality.checks import require_passed
from tallyhouse.quality.suites import WAREHOUSE_TESTS
from tallyhouse.session import build_session
from tallyhouse.sources.csv_sheets import read_text_lines
from tallyhouse.sources.published import PublishedFolder
from tallyhouse.sources.scratch import cached
from tallyhouse.sources.sinks import register_table
from tallyhouse.sources.tables import read_table, read_yearly_sheets
from tallyhouse.streaming.customers import CustomerRfm, SecondPurchaseCoupons
from tallyhouse.streaming.feed import FactAppend, InvoiceTotals, QualityMonitor
from tallyhouse.streaming.jobs import target_batch_bytes, read_stream
from tallyhouse.streaming.live import HourlyRevenue, QuickCancellations

log = logging.getLogger("tallyhouse")

# Exit codes for non-retryable failures. An unhandled exception exits with 1.
EXIT_USAGE_ERROR = 2
EXIT_CHECK_FAILED = 3

FOLDER_OPTIONS = {
    "target": "folder of the job's tables; without it, the run is a trial that keeps nothing and writes to no database",
    "warehouse": "read the warehouse that was built with this target, instead of the raw table",
    "star": "read the star that was loaded with this target, instead of the raw table",
}

STREAMS = {
    "fact-append": FactAppend,
    "invoice-totals": InvoiceTotals,
    "quality-monitor": QualityMonitor,
    "hourly-revenue": HourlyRevenue,
    "quick-cancellations": QuickCancellations,
    "customer-rfm": CustomerRfm,
    "coupons": SecondPurchaseCoupons,
}


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=40)


def _has_parameter(function: Callable, parameter: str) -> bool:
    return parameter in inspect.signature(function).parameters


def _list_jobs() -> None:
    for name, job in sorted(catalog.jobs().items()):
        print(f"{name}: {catalog.summary(job)}")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job by name, and show or write its result."""
    job = catalog.jobs()[args.job]
    _write_or_show(
        job(
            spark,
            args.data,
            **{name: getattr(args, name) for name in catalog.options(job)},
        ),
        args,
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest decoded sheets into the raw table."""
    if args.data:
        sheets = read_yearly_sheets(spark, args.data)
    else:
        sheets = {label: spark.read.parquet(path) for label, path in args.sheet}
    land_sheets(sheets, args.target)
    if args.table:
        register_table(spark, args.table, args.target)


def _ingest_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest CSV files and quarantine malformed lines."""
    land_text_lines(read_text_lines(spark, args.files), args.target)


def _reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild and publish the integer-keyed star schema."""
    if args.stage and not args.work:
        raise SystemExit(
            "--stage needs --work, where the earlier stages left their outputs"
        )
    star = resolve_star_target(spark, args.target)
    if not args.work:
        reload_from_sheets(
            spark, args.data, star, posixpath.join(args.target, "quarantine")
        )
        return
    pipeline = StagedReload(
        spark, args.data, args.work, star, RetryPolicy(delay_seconds=args.retry_delay)
    )
    if args.stage:
        pipeline.run_stages(args.stage)
    else:
        pipeline.resume()


def _require_tests_pass(warehouse: Warehouse) -> None:
    with cached(warehouse.test()) as results:
        results.orderBy("passed", "model", "column_name", "test").show(
            len(WAREHOUSE_TESTS), truncate=False
        )
        require_passed(results)


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the hash-keyed warehouse, then test it."""
    retry_policy = RetryPolicy(delay_seconds=args.retry_delay)
    warehouse = Warehouse(
        spark,
        args.data,
        args.target,
        args.first_day,
        args.last_day,
        args.as_of,
        retry_policy,
    )
    warehouse.build()
    if args.database:
        warehouse.register(args.database)
    _require_tests_pass(warehouse)


def _test(spark: SparkSession, args: argparse.Namespace) -> None:
    """Test a stored warehouse without building it, or list one test's violations."""
    warehouse = Warehouse(spark, args.data, args.target)
    if args.violations:
        _write_or_show(warehouse.violations(args.violations), args)
    else:
        _require_tests_pass(warehouse)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL file against the published star schema or, with --data, the stored warehouse."""
    tables = (
        Warehouse(spark, args.data, args.target).models()
        if args.data
        else resolve_star_target(spark, args.target).read()
    )
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    _write_or_show(spark.sql(args.file.read_text(encoding="utf-8")), args)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a folder."""
    job_class, job_kwargs = STREAMS[args.job], {}
    if _has_parameter(job_class, "products"):
        if not args.data:
            raise SystemExit(f"{args.job} needs --data for the product register")
        job_kwargs["products"] = read_table(spark, args.data, "product_register")
    job = job_class(spark, args.target, **job_kwargs)
    job.run(
        read_stream(spark, args.inbox, job.source_table, target_batch_bytes(spark)),
        every=args.every,
    )
    if args.output:
        job.result().write.parquet(args.output)


def _list_stale_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders of a versioned table that its current version no longer uses."""
    for folder in PublishedFolder(spark, args.target).retired_folders():
        print(folder)


def _add_result_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")


def _add_job_subcommands(run_parser: argparse.ArgumentParser) -> None:
    """Add one subcommand per job, with an option for each of the job's optional parameters."""
    subparsers = run_parser.add_subparsers(
        dest="job", required=True, metavar="JOB", help="a name from the list command"
    )
    for name, job in sorted(catalog.jobs().items()):
        parser = subparsers.add_parser(name, description=inspect.getdoc(job))
        parser.add_argument("--data", required=True, help="folder of the input tables")
        for option, default in catalog.options(job).items():
            if option in FOLDER_OPTIONS:
                parser.add_argument(f"--{option}", help=FOLDER_OPTIONS[option])
            else:
                arg_type = (
                    date.fromisoformat if isinstance(default, date) else type(default)
                )
                parser.add_argument(
                    f"--{option.replace('_', '-')}",
                    type=arg_type,
                    default=default,
                    help=f"[{default}]",
                )
        _add_result_options(parser)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="A sales warehouse on PySpark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit doesn't set one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs with what they return.")

    def add_command(
        name: str, action: Callable, *, data: bool | None, target: bool
    ) -> argparse.ArgumentParser:
        """Add a subcommand. `data` and `target` set whether those options are required; `data=None` omits --data."""
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        if data is not None:
            subparser.add_argument(
                "--data", required=data, help="folder of the input tables"
            )
        subparser.add_argument(
            "--target", required=target, help="folder of the tables that the job keeps"
        )
        return subparser

    run = subparsers.add_parser("run", help=_run.__doc__, description=_run.__doc__)
    run.set_defaults(action=_run)
    _add_job_subcommands(run)

    land = add_command("land", _ingest, data=None, target=True)
    land.add_argument(
        "--table", help="also give the raw table this name in Spark's catalog"
    )
    source_group = land.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder of the two yearly sheets")
    source_group.add_argument(
        "--sheet",
        nargs=2,
        action="append",
        metavar=("LABEL", "PATH"),
        help="any Parquet sheet",
    )

    land_csv = add_command("land-csv", _ingest_csv, data=None, target=True)
    land_csv.add_argument(
        "--files", required=True, help="folder or glob of the CSV files"
    )

    reload = add_command("reload", _reload, data=True, target=True)
    reload.add_argument(
        "--work", help="keep the stages' outputs here, and resume from them"
    )
    reload.add_argument("--stage", choices=STAGES, help="run only this stage")

    build = add_command("build", _build, data=True, target=True)
    build.add_argument(
        "--first-day",
        type=date.fromisoformat,
        default=CALENDAR_START,
        help="of the calendar",
    )
    build.add_argument(
        "--last-day",
        type=date.fromisoformat,
        default=CALENDAR_END,
        help="of the calendar",
    )
    build.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=AS_OF,
        help="the day that recency is counted to",
    )
    build.add_argument(
        "--database", help="also list the tables in this database of Spark's catalog"
    )

    test = add_command("test", _test, data=True, target=True)
    test.add_argument(
        "--violations",
        choices=[check.name for check in WAREHOUSE_TESTS],
        metavar="MODEL.COLUMN.TEST",
    )

    sql = add_command("sql", _sql, data=False, target=True)
    sql.add_argument("file", type=Path, help="a file with one query")

    stream = add_command("stream", _stream, data=False, target=True)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--inbox", required=True, help="folder where new files appear")
    stream.add_argument(
        "--every",
        help="keep running with a batch this often, e.g. '1 minute'; default: catch up once",
    )
    stream.add_argument(
        "--output",
        help="after catching up, copy the job's table to this new Parquet folder",
    )

    add_command("retired", _list_stale_folders, data=None, target=True)

    for subparser in (test, sql):
        _add_result_options(subparser)
    for subparser in (reload, build):
        subparser.add_argument(
            "--retry-delay",
            type=float,
            default=60,
            help="seconds before each of the two retries",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command, in the given session or a new one, and return the exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(spark or build_session(args.master), args)
    except DataCheckError as error:
        log.error("%s", error)
        return EXIT_CHECK_FAILED
    except (FileExistsError, FileNotFoundError) as error:
        log.error("%s", error)
        return EXIT_USAGE_ERROR
    return 0
