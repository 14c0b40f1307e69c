"""Helpers for passing input columns through an operator without name collisions.

An operator packs each input row into the struct `row`, adds its own working columns, and unpacks the struct at the
end. Extra columns pass through, and a result column replaces any input column of the same name.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Composite key that identifies documents even when ids are null or duplicated. `id_order` sorts null ids last.
DOCUMENT_KEY = ("id_order", "text_hash")
_MAX_ID = 2**63 - 1


def pack(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack all input columns into the struct `row` and add `extra_columns` alongside it."""
    return rows.select(
        F.struct("*").alias("row"),
        *[column.alias(name) for name, column in extra_columns.items()]
    )


def pack_documents(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Pack documents as in `pack`, adding the `DOCUMENT_KEY` columns."""
    id_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return pack(docs, id_order=id_order, text_hash=F.xxhash64("text"), **extra_columns)


def unpack(packed: DataFrame, results: Mapping[str, Column] | None = None) -> DataFrame:
    """Restore the original columns and append `results`. A result replaces any column of the same name."""
    original = {
        name: F.col("row")[name] for name in packed.schema["row"].dataType.names
    }
    columns = {
        name.lower(): column.alias(name)
        for name, column in [*original.items(), *(results or {}).items()]
    }
    return packed.select(*columns.values())


def with_struct_fields(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of an expensive struct expression as a column.

    The struct is wrapped in a generator (`explode`), because the optimizer would inline a plain column's expression
    into every downstream filter on it.
    """
    packed = pack(rows, result=F.explode(F.array(struct_column)))
    return unpack(
        packed,
        {
            name: F.col("result")[name]
            for name in packed.schema["result"].dataType.names
        },
    )
