"""Data tests. A test selects its violations from a set of named models, and passes if there are none."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import DataCheckError
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import lookup

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class DataTest:
    """A data quality rule for a model's column.

    `violations` selects the rows that break the rule. If counting them is cheaper than listing them, the optional
    `counted` returns rows whose `count` column sums to the number of violations.
    """

    model: str
    column_name: str
    test: str
    violations: Callable[[Models], DataFrame]
    counted: Callable[[Models], DataFrame] | None = None

    @property
    def name(self) -> str:
        return f"{self.model}.{self.column_name}.{self.test}"

    def failures(self, models: Models) -> DataFrame:
        """Return a DataFrame with a single `count` column that sums to the number of violations."""
        if self.counted:
            return self.counted(models).select("count")
        return self.violations(models).selectExpr("1L AS count")


def not_null(model: str, column: str) -> DataTest:
    """Create a test that reports the rows where `column` is null."""
    return DataTest(
        model, column, "not_null", lambda models: models[model].filter(F.isnull(column))
    )


def unique(model: str, *columns: str) -> DataTest:
    """Create a test that reports each duplicate key with its count. Keys containing nulls are ignored."""

    def find_duplicates(models: Models) -> DataFrame:
        return (
            models[model]
            .dropna(subset=list(columns))
            .groupBy(*columns)
            .count()
            .filter("count > 1")
        )

    return DataTest(model, ",".join(columns), "unique", find_duplicates)


def accepted_values(model: str, column: str, values: Sequence[str]) -> DataTest:
    """Create a test that reports each distinct value not in `values` with its count. Nulls are ignored."""

    def find_invalid_values(models: Models) -> DataFrame:
        return (
            models[model].filter(~F.col(column).isin(*values)).groupBy(column).count()
        )

    return DataTest(model, column, "accepted_values", find_invalid_values)


def relationships(model: str, column: str, parent: str) -> DataTest:
    """Create a test that reports the rows whose foreign key is missing from `parent`. Null keys are ignored.

    Counting aggregates the model by key before the join, so its individual rows are never shuffled.
    """

    def drop_null_keys(models: Models) -> DataFrame:
        return models[model].filter(F.isnotnull(column))

    def find_orphans(models: Models) -> DataFrame:
        return lookup(
            drop_null_keys(models), models[parent].select(column), [column], "anti"
        )

    def count_orphans_by_key(models: Models) -> DataFrame:
        return (
            drop_null_keys(models)
            .groupBy(column)
            .count()
            .join(models[parent], column, "anti")
        )

    return DataTest(model, column, "relationships", find_orphans, count_orphans_by_key)


def same_row_count(model: str, source: str) -> DataTest:
    """Create a test that reports a single row with both row counts if they differ."""

    def find_count_mismatch(models: Models) -> DataFrame:
        tagged_rows = union_all(
            models[name].select(F.lit(name).alias("side")) for name in (model, source)
        )
        counts = tagged_rows.agg(
            *[F.count_if(F.col("side") == name).alias(name) for name in (model, source)]
        )
        return counts.filter(F.col(model) != F.col(source))

    return DataTest(model, "*", "row_count", find_count_mismatch)


def run_tests(tests: Sequence[DataTest], models: Models) -> DataFrame:
    """Return each test's number of `failures`. All tests run in one query, so a failing test doesn't stop the rest."""
    spark = models[tests[0].model].sparkSession
    zero_counts = spark.range(len(tests), numPartitions=1).selectExpr(
        "id", "0L AS count"
    )
    failure_counts = [
        test.failures(models).selectExpr(f"{index}L AS id", "count")
        for index, test in enumerate(tests)
    ]
    counts = (
        union_all([zero_counts, *failure_counts])
        .groupBy("id")
        .agg(F.sum("count").alias("failures"))
    )
    labels = [
        F.get(
            F.lit([getattr(test, label) for test in tests]), F.col("id").cast("int")
        ).alias(label)
        for label in ("model", "column_name", "test")
    ]
    return counts.select(*labels, "failures", (F.col("failures") == 0).alias("passed"))


def require_passed(results: DataFrame) -> None:
    """Raise `DataCheckError` if any test failed in the results of `run_tests`."""
    failed = [
        f"{row.model}.{row.column_name}.{row.test} ({row.failures:,})"
        for row in results.filter("NOT passed").collect()
    ]
    if failed:
        raise DataCheckError(f"failed data tests: {', '.join(sorted(failed))}")
