"""Schemas and readers for the input tables, each stored in the data directory as `NAME.parquet`."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SOURCE_COLUMN_TYPES = {
    "invoice": StringType(),
    "stockcode": StringType(),
    "description": StringType(),
    "quantity": LongType(),
    "invoicedate": TimestampNTZType(),
    "price": DoubleType(),
    "customer_id": DoubleType(),
    "country": StringType(),
}

# The eight columns of an invoice line. There is no primary key: lines are duplicates if all eight match.
SOURCE_LINE_SCHEMA = _build_schema(**_SOURCE_COLUMN_TYPES)
SOURCE_COLUMNS = tuple(_SOURCE_COLUMN_TYPES)

SCHEMAS = {
    "invoice_lines": _build_schema(**_SOURCE_COLUMN_TYPES, source_sheet=StringType()),
    "sheet_first_year": SOURCE_LINE_SCHEMA,
    "sheet_second_year": SOURCE_LINE_SCHEMA,
    "export_lines": _build_schema(
        file_name=StringType(), line_no=LongType(), line_text=StringType()
    ),
    "invoice_feed": _build_schema(
        message_id=LongType(),
        sent_at=TimestampNTZType(),
        revision=IntegerType(),
        **_SOURCE_COLUMN_TYPES,
    ),
    "product_register": _build_schema(
        product_key=LongType(),
        stock_code=StringType(),
        description=StringType(),
        category=StringType(),
    ),
    "customer_register": _build_schema(
        customer_key=LongType(), customer_id=StringType(), country=StringType()
    ),
    "category_rules": _build_schema(
        rule_id=LongType(),
        keyword=StringType(),
        category=StringType(),
        priority=IntegerType(),
    ),
}

# Maps each yearly sheet's lineage label to its table name.
YEARLY_SHEETS = {
    "Year 2009-2010": "sheet_first_year",
    "Year 2010-2011": "sheet_second_year",
}


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since spreadsheet decoders emit NaN for empty numeric cells."""
    double_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    return df.withColumns(
        {name: F.expr(f"nanvl(`{name}`, NULL)") for name in double_columns}
    )


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in the data directory."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, matching columns by name."""
    return nan_as_null(
        spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    )


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed raw table: the eight source columns and `source_sheet`."""
    return read_table(spark, data_dir, "invoice_lines")


def read_yearly_sheets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the decoded yearly sheets, keyed by lineage label."""
    return {
        label: read_table(spark, data_dir, name)
        for label, name in YEARLY_SHEETS.items()
    }
