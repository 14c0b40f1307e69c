"""Conform decoded spreadsheet sheets to the raw table schema without cleaning their values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.errors import DataCheckError
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.tables import SOURCE_COLUMNS, SOURCE_LINE_SCHEMA, nan_as_null


def conform(sheet_df: DataFrame) -> DataFrame:
    """Normalize headers such as ' Customer ID' to the source column names and cast to the source schema.

    Code columns are cast to strings even if a sheet contains only numeric codes.
    """
    column_names = [
        header.strip().lower().replace(" ", "_") for header in sheet_df.columns
    ]
    missing = [name for name in SOURCE_COLUMNS if name not in column_names]
    if missing:
        raise DataCheckError(f"the sheet has no column for {', '.join(missing)}")
    return nan_as_null(sheet_df.toDF(*column_names).to(SOURCE_LINE_SCHEMA))


def union_sheets(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Conform and union all sheets, recording each sheet's label in `source_sheet`."""
    return union_all(
        conform(df).withColumn("source_sheet", F.lit(label))
        for label, df in sheets.items()
    )
