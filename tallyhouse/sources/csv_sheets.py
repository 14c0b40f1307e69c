"""Parse sheets delivered as CSV files, each with its own header.

Spark's CSV source applies one column order to all files and tolerates unclosed quotes, so these files are read
as text lines and parsed with column expressions. Large files are split across tasks like any other text file.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import strip_whitespace
from tallyhouse.operators.joins import lookup, materialize_if_large
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import SOURCE_COLUMNS, SOURCE_LINE_SCHEMA

LANDED, REJECTED = "landed", "rejected"
REQUIRED_COLUMNS = ("invoice", "invoicedate")

# A field is either quoted, with inner quotes doubled, or extends to the next comma. Possessive
# quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_NUMBER_PATTERN = r"-?[0-9]{1,18}(?:\.[0-9]+)?"

# Accepted formats per column; a line with any other text in these columns is rejected.
VALIDATION_PATTERNS = {
    "quantity": r"-?[0-9]{1,18}",
    "invoicedate": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "price": _NUMBER_PATTERN,
    "customer_id": _NUMBER_PATTERN,
}


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under `path` as rows of file_name, line_no and line_text.

    Lines are numbered within each file split, then offset by the line count of the preceding splits.
    """
    text_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    lines_df = materialize(text_df)
    split_window = Window.partitionBy("file_name").orderBy("split_start")
    line_offset = (
        F.sum("lines").over(split_window) - F.col("lines") - F.col("first_read") + 1
    )
    offsets_df = (
        lines_df.groupBy("file_name", "split_start")
        .agg(F.count("*").alias("lines"), F.min("read_order").alias("first_read"))
        .select("file_name", "split_start", line_offset.alias("shift"))
    )
    return lookup(
        lines_df,
        materialize_if_large(offsets_df),
        ["file_name", "split_start"],
        "inner",
    ).select(
        "file_name",
        (F.col("read_order") + F.col("shift")).alias("line_no"),
        "line_text",
    )


def _split_fields(line: Column) -> Column:
    """Split a line into raw fields, or return null if its quotes are unbalanced."""
    terminated = F.concat(line, F.lit(","))
    return F.when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN},)*+\z"),
        F.regexp_extract_all(terminated, F.lit(rf"\G({_FIELD_PATTERN}),")),
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), F.lit(None))
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header field count and the position of each source column."""
    header = F.btrim("line_text", F.lit("\N{BYTE ORDER MARK}"))
    names = F.transform(
        _split_fields(header),
        lambda field: F.translate(
            F.lower(strip_whitespace(_unquote_field(field))), " ", "_"
        ),
    )
    positions = [
        F.nullifzero(F.array_position("names", name)).cast("int")
        for name in SOURCE_COLUMNS
    ]
    return (
        lines_df.filter(F.col("line_no") == 1)
        .select("file_name", names.alias("names"))
        .select(
            "file_name",
            F.array_size("names").alias("width"),
            F.array(*positions).alias("places"),
        )
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into typed columns using its file's header.

    Returns file_name, line_no, status and the source columns, which are null for rejected lines. The
    reason and line_text columns are populated only for rejected lines.
    """
    data_df = lookup(
        lines_df.filter(F.col("line_no") > 1),
        materialize_if_large(_parse_headers(lines_df)),
        ["file_name"],
    )
    fields_df = data_df.withColumn(
        "fields", _split_fields(F.col("line_text"))
    ).withColumns(
        {
            f"{name}_text": _unquote_field(
                F.try_element_at("fields", F.col("places")[index])
            )
            for index, name in enumerate(SOURCE_COLUMNS)
        }
    )

    def parse_column(name: str) -> Column:
        text = F.col(f"{name}_text")
        if name not in VALIDATION_PATTERNS:
            return text
        return F.when(
            text.rlike(rf"\A{VALIDATION_PATTERNS[name]}\z"),
            text.try_cast(SOURCE_LINE_SCHEMA[name].dataType),
        )

    reason = (
        F.when(F.col("width").isNull(), "no readable header")
        .when(F.col("fields").isNull(), "unpaired quote")
        .when(F.array_size("fields") != F.col("width"), "wrong number of fields")
    )
    for name in REQUIRED_COLUMNS:
        reason = reason.when(F.col(f"{name}_text").isNull(), f"missing {name}")
    for name in VALIDATION_PATTERNS:
        reason = reason.when(
            F.col(f"{name}_text").isNotNull() & F.col(name).isNull(),
            f"malformed {name}",
        )

    is_valid = F.col("reason").isNull()
    return (
        fields_df.withColumns({name: parse_column(name) for name in SOURCE_COLUMNS})
        .withColumn("reason", reason)
        .select(
            "file_name",
            "line_no",
            F.when(is_valid, LANDED).otherwise(REJECTED).alias("status"),
            *[F.when(is_valid, F.col(name)).alias(name) for name in SOURCE_COLUMNS],
            "reason",
            F.when(~is_valid, F.col("line_text")).alias("line_text"),
        )
    )
