"""Build and test the hash-keyed warehouse: a staging view, three dimensions, a fact table and four marts."""

import posixpath
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import MONEY
from tallyhouse.operators.frames import union_all
from tallyhouse.period import AS_OF, CALENDAR_END, CALENDAR_START
from tallyhouse.plans.retries import RetryPolicy
from tallyhouse.quality.checks import Models, run_tests
from tallyhouse.quality.suites import WAREHOUSE_TESTS
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import scratch_path, scratch_scope
from tallyhouse.sources.sinks import overwrite, register_table
from tallyhouse.warehouse import dimensions, marts
from tallyhouse.warehouse.facts import write_clustered_fact
from tallyhouse.warehouse.staging import filter_sales, stage_invoice_lines

STAGING_VIEW = "stage_invoice_lines"
TABLES = (
    "dim_date",
    "dim_product",
    "dim_customer",
    "fct_sales",
    "mart_sales",
    "mart_monthly_revenue",
    "mart_rfm",
    "mart_cohort_retention",
)


def read_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Read the eight warehouse tables stored in `target`."""
    return run_concurrently(
        spark,
        {
            name: partial(spark.read.parquet, posixpath.join(target, name))
            for name in TABLES
        },
    )


@dataclass(frozen=True)
class Warehouse:
    """Models built from the raw table in `data_dir` and stored under `target`. Trial builds use a separate target."""

    spark: SparkSession
    data_dir: str
    target: str
    first_day: date = CALENDAR_START
    last_day: date = CALENDAR_END
    as_of: date = AS_OF
    retries: RetryPolicy = RetryPolicy()

    def build(self) -> Models:
        """Rebuild and overwrite all tables, and return the stored models."""
        with scratch_scope(self.spark):
            return self.retries.run("the warehouse build", self._build)

    def models(self) -> Models:
        """Return the models from a previous build without rebuilding them."""
        return {STAGING_VIEW: self._staging(), **read_tables(self.spark, self.target)}

    def test(self) -> DataFrame:
        """Run all declared data tests on the stored models and return the results."""
        return run_tests(WAREHOUSE_TESTS, self.models())

    def violations(self, test_name: str) -> DataFrame:
        """The violating rows of one test, named like 'fct_sales.date_key.relationships'."""
        tests = {test.name: test for test in WAREHOUSE_TESTS}
        return tests[test_name].violations(self.models())

    def register(self, database: str) -> None:
        """Register the stored tables in a database of the session's catalog, for SQL and dashboard tools."""
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
        )
        for name in TABLES:
            register_table(self.spark, f"{database}.{name}", self._path(name))

    def _path(self, name: str) -> str:
        return posixpath.join(self.target, name)

    def _staging(self) -> DataFrame:
        lines = stage_invoice_lines(self.spark, self.data_dir)
        lines.createOrReplaceTempView(STAGING_VIEW)
        return lines

    def _build(self) -> Models:
        """Build the star schema from staging, then the marts from the stored star schema.

        The wide mart reads its fact rows from staging, where they still have their original descriptions and countries.
        """
        lines = self._staging()
        description_counts, country_counts = dimensions.materialize_label_counts(
            lines, lines
        )
        calendar = dimensions.calendar_between(
            self.spark, self.first_day, self.last_day
        )
        products = dimensions.product_dimension(
            description_counts, "count", tallied=True
        )
        customers = dimensions.customer_dimension(country_counts, "count", tallied=True)
        star_tables = self._store_level(
            dim_date=lambda path: overwrite(calendar, path),
            dim_product=lambda path: overwrite(products, path),
            dim_customer=lambda path: overwrite(customers, path),
            fct_sales=lambda path: write_clustered_fact(lines, path),
        )

        sales = filter_sales(star_tables["fct_sales"])
        wide_sales = marts.wide_sales(
            lines,
            star_tables["dim_date"],
            star_tables["dim_product"],
            star_tables["dim_customer"],
            description_counts,
            country_counts,
        )
        mart_tables = self._store_level(
            mart_sales=lambda path: overwrite(wide_sales, path),
            mart_monthly_revenue=lambda path: overwrite(
                marts.monthly_growth(sales), path
            ),
            mart_rfm=lambda path: overwrite(
                marts.rfm_by_customer_key(sales, self.as_of), path
            ),
            mart_cohort_retention=lambda path: overwrite(
                marts.retention_by_customer_key(sales), path
            ),
        )
        return {STAGING_VIEW: lines, **star_tables, **mart_tables}

    def _store_level(self, **writers) -> dict[str, DataFrame]:
        actions = {
            name: lambda name=name: writers[name](self._path(name)) for name in writers
        }
        return run_concurrently(self.spark, actions)


def summarize(models: Models) -> DataFrame:
    """Return each model's row count and the total of its revenue or monetary column, if it has one."""

    def summarize_model(name: str, model: DataFrame) -> DataFrame:
        amount_column = next(
            (column for column in ("revenue", "monetary") if column in model.columns),
            None,
        )
        return model.agg(
            F.lit(name).alias("model"),
            F.lit("view" if name == STAGING_VIEW else "table").alias("stored_as"),
            F.count("*").alias("row_count"),
            (F.sum(amount_column) if amount_column else F.lit(None))
            .cast(MONEY)
            .alias("revenue_total"),
        )

    return union_all(summarize_model(name, model) for name, model in models.items())


def warehouse_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_day: date = CALENDAR_START,
    last_day: date = CALENDAR_END,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the nine warehouse models from the raw table and return the row count and revenue of each.

    Staging is a view and the other eight overwrite their tables under `target`, so a trial build with a separate
    target leaves production untouched. A failed build is retried up to twice.
    """
    folder = target or scratch_path(spark, "warehouse")
    return summarize(
        Warehouse(spark, data_dir, folder, first_day, last_day, as_of).build()
    )


def read_or_build_models(
    spark: SparkSession, data_dir: str, target: str | None
) -> Models:
    """Read the models stored in `target`, or build them in a scratch folder if no target is given."""
    if target:
        return Warehouse(spark, data_dir, target).models()
    return Warehouse(spark, data_dir, scratch_path(spark, "warehouse")).build()


def warehouse_tests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the declared data tests on the warehouse in `target`, or on a fresh trial build if no target is given.

    The tests cover keys, grain, referential integrity and accepted values. Returns one row per test with its failure
    count. The `test` command also lists a test's violations and exits with an error if any test fails.
    """
    return run_tests(WAREHOUSE_TESTS, read_or_build_models(spark, data_dir, target))
