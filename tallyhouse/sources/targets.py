"""Load targets that atomically replace a set of related tables in a folder or a PostgreSQL database."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import require_equal
from tallyhouse.sources.published import PublishedFolder

INSERT_BATCH_ROWS = 5000

Check = Callable[[Mapping[str, DataFrame]], object]


@dataclass(frozen=True)
class Table:
    """A target table definition. `columns` maps names to SQL types; the first column is the primary key."""

    name: str
    columns: Mapping[str, str]
    nullable: Sequence[str] = ()
    natural_key: Sequence[str] = ()
    parents: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the table's columns in order and cast them to their declared types."""
        spark_types = {
            name: "string" if dtype.startswith("varchar") else dtype
            for name, dtype in self.columns.items()
        }
        return df.selectExpr(
            *[
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in spark_types.items()
            ]
        )

    def create_statement(self) -> str:
        """Build the CREATE TABLE statement, including constraints."""
        clauses = [
            f"{name} {dtype}" if name in self.nullable else f"{name} {dtype} NOT NULL"
            for name, dtype in self.columns.items()
        ]
        clauses.append(f"PRIMARY KEY ({self.key})")
        if self.natural_key:
            clauses.append(f"UNIQUE ({', '.join(self.natural_key)})")
        clauses += [
            f"FOREIGN KEY ({name}) REFERENCES {parent} ({name})"
            for name, parent in self.parents.items()
        ]
        return f"CREATE TABLE IF NOT EXISTS {self.name} ({', '.join(clauses)})"


class Target(Protocol):
    """Interface for the destination of a full reload."""

    def replace(self, dfs: Mapping[str, DataFrame], check: Check | None = None) -> None:
        """Atomically replace every table, parents first. On failure, readers still see all the previous tables.

        `check` validates the new tables before they become visible and can raise to abort the replacement.
        """

    def read(self) -> dict[str, DataFrame]:
        """Return the published tables, keyed by name."""


@dataclass(frozen=True)
class FolderTarget:
    """Parquet tables under one folder. `tables` must list parent tables before their children."""

    spark: SparkSession
    tables: Sequence[Table]
    path: str

    def replace(self, dfs: Mapping[str, DataFrame], check: Check | None = None) -> None:
        with PublishedFolder(self.spark, self.path).change() as draft:
            stored_dfs = {
                table.name: draft.put(table.name, table.conform(dfs[table.name]))
                for table in self.tables
            }
            if check:
                check(stored_dfs)

    def read(self) -> dict[str, DataFrame]:
        version = PublishedFolder(self.spark, self.path).current()
        return {table.name: version.read(table.name) for table in self.tables}


@dataclass(frozen=True)
class DatabaseTarget:
    """PostgreSQL tables accessed over JDBC. `tables` must list parent tables before their children.

    Spark tasks can't share a transaction, so they load staging tables in parallel. A single database transaction
    then reloads all target tables from staging. It truncates them together, because deleting from a parent table
    would trigger a foreign key check on its child tables for every row.
    """

    spark: SparkSession
    tables: Sequence[Table]
    url: str = field(repr=False)
    connections: int = 16

    def replace(self, dfs: Mapping[str, DataFrame], check: Check | None = None) -> None:
        if check:
            check({table.name: table.conform(dfs[table.name]) for table in self.tables})
        for table in self.tables:
            df = table.conform(dfs[table.name])
            self.write_side_table(df, f"{table.name}_incoming")
            # Reconcile row counts: a task retried after its commit would have inserted duplicates.
            staged_count = self.query(
                f"SELECT COUNT(*) AS row_count FROM {table.name}_incoming"
            ).first()[0]
            require_equal(f"rows sent for {table.name}", staged_count, df.count())
        self.run_transaction(
            [
                *(table.create_statement() for table in self.tables),
                f"TRUNCATE TABLE {', '.join(table.name for table in self.tables)}",
                *(
                    f"INSERT INTO {table.name} ({', '.join(table.columns)}) SELECT * FROM {table.name}_incoming"
                    for table in self.tables
                ),
                *(f"DROP TABLE {table.name}_incoming" for table in self.tables),
            ]
        )

    def read(self) -> dict[str, DataFrame]:
        return {
            table.name: table.conform(self._read_in_ranges(table))
            for table in self.tables
        }

    def write_side_table(self, df: DataFrame, name: str) -> None:
        options = {
            "batchsize": str(INSERT_BATCH_ROWS),
            "reWriteBatchedInserts": "true",
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(self.url, name, mode="overwrite", properties=options)

    def query(self, statement: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc").options(url=self.url, query=statement).load()
        )

    def run_transaction(self, statements: Iterable[str]) -> None:
        """Execute the statements in a single transaction, rolling back on failure."""
        connection = self.connect()
        try:
            connection.setAutoCommit(False)
            cursor = connection.createStatement()
            for statement in statements:
                cursor.execute(statement)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def connect(self):
        return self.spark._jvm.java.sql.DriverManager.getConnection(self.url)

    def _read_in_ranges(self, table: Table) -> DataFrame:
        bounds_df = self.query(
            f"SELECT MIN({table.key}) AS low, MAX({table.key}) AS high FROM {table.name}"
        )
        lower_bound, upper_bound = bounds_df.select(
            F.zeroifnull("low"), F.zeroifnull("high")
        ).first()
        return self.spark.read.jdbc(
            self.url, table.name, table.key, lower_bound, upper_bound, self.connections
        )
