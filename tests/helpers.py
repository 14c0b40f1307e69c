"""Helpers for building small inputs, running jobs concurrently and comparing results."""

import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse import crosscheck
from tallyhouse.sources.tables import SCHEMAS, nan_as_null

# Disable broadcast joins and shuffle partition coalescing so small inputs are planned like large ones.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def line(
    invoice="100",
    stockcode="10001",
    quantity=1,
    at="2010-03-01 10:00",
    price=2.5,
    **other,
) -> dict:
    """Build a raw invoice line with defaults, so tests only specify the relevant fields."""
    return {
        "invoice": invoice,
        "stockcode": stockcode,
        "description": "RED MUG",
        "quantity": quantity,
        "invoicedate": datetime.fromisoformat(at),
        "price": price,
        "customer_id": 7,
        "country": "Brevania",
        "source_sheet": "Year 2009-2010",
        **other,
    }


def make_message(message_id: int, revision=1, sent=None, **overrides) -> dict:
    """Build a feed message. `sent` defaults to the invoice timestamp."""
    row = line(**overrides)
    sent_at = datetime.fromisoformat(sent) if sent else row["invoicedate"]
    return {"message_id": message_id, "revision": revision, "sent_at": sent_at, **row}


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return nan_as_null(spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name]))


def raw(spark: SparkSession, *lines: dict) -> DataFrame:
    return table(spark, "invoice_lines", lines)


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Write every source table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@contextmanager
def side_by_side(
    spark: SparkSession, run: Callable[..., object], cases: Iterable[tuple]
) -> Iterator[dict[Hashable, Future]]:
    """Submit `run(session, *case)` for each case in its own Spark session and yield the futures by case.

    Query planning dominates the runtime of small jobs, so several run concurrently.
    """
    pool = ThreadPoolExecutor(max_workers=7)
    try:
        yield {
            case: pool.submit(lambda case=case: run(spark.newSession(), *case))
            for case in cases
        }
    finally:
        pool.shutdown(cancel_futures=True)


def configure_for_large_data(session: SparkSession) -> SparkSession:
    for key, value in LARGE_DATA_SETTINGS.items():
        session.conf.set(key, value)
    return session


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(query))


def expected_result(data_dir: str, name: str) -> pa.Table:
    return run_duckdb_query(data_dir, crosscheck.render_statement(name))


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return sorted row tuples, optionally projected to `columns`. Nulls sort last; floats are the last sort keys."""
    arrow = result if isinstance(result, pa.Table) else result.toArrow()
    arrow = arrow.select(list(columns)) if columns else arrow
    sort_fields = sorted(
        arrow.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    arrow = arrow.sort_by(
        [
            (field.name, "ascending")
            for field in sort_fields
            if not pa.types.is_nested(field.type)
        ]
    )
    return list(zip(*[column.to_pylist() for column in arrow.columns]))


def _values_equal(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted


def assert_tables_equal(
    found: DataFrame | pa.Table, wanted: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    found, wanted = (
        side if isinstance(side, pa.Table) else side.toArrow()
        for side in (found, wanted)
    )
    found_columns, wanted_columns = (
        [(field.name, field.type) for field in side.schema] for side in (found, wanted)
    )
    assert (
        found_columns == wanted_columns
    ), f"columns {found_columns}, expected {wanted_columns}"
    assert (
        found.num_rows == wanted.num_rows
    ), f"{found.num_rows} rows, expected {wanted.num_rows}"
    for row, wanted_row in zip(sorted_rows(found), sorted_rows(wanted)):
        assert row == wanted_row or all(
            map(_values_equal, row, wanted_row)
        ), f"row {row}, expected {wanted_row}"
