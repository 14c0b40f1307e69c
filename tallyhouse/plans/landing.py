"""Landing layer: store source data with its lineage and reconcile row counts against the source."""

import logging
import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import require_equal
from tallyhouse.quality.audits import profile
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_sheets import LANDED, REJECTED, parse_lines
from tallyhouse.sources.scratch import create_scratch_folder, scratch_path
from tallyhouse.sources.sheets import union_sheets
from tallyhouse.sources.sinks import create, overwrite
from tallyhouse.sources.tables import SOURCE_COLUMNS, read_table, read_yearly_sheets

log = logging.getLogger(__name__)

RAW_VIEW = "raw_invoice_lines"


def land_sheets(sheets: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Overwrite the raw table at `path` with the union of the sheets, log its profile and register it as `RAW_VIEW`."""
    source = union_sheets(sheets)
    raw = overwrite(source, path)
    stats_by_sheet = {}
    for row in profile(raw).collect():
        stats_by_sheet.setdefault(row.source_sheet, []).append(row)
    for label, stats in sorted(stats_by_sheet.items()):
        sheet = stats[0]
        null_counts = {row.column_name: row.null_count for row in stats}
        log.info(
            "%s: %d rows, %s to %s, nulls %s",
            label,
            sheet.row_count,
            sheet.first_time,
            sheet.last_time,
            null_counts,
        )
    require_equal(
        "landed rows",
        sum(stats[0].row_count for stats in stats_by_sheet.values()),
        source.count(),
    )
    raw.createOrReplaceTempView(RAW_VIEW)
    return raw


def land_text_lines(text_lines: DataFrame, folder: str) -> DataFrame:
    """Write parsed CSV lines to `folder/raw`, and malformed lines verbatim to `folder/quarantine`.

    Returns one stored row per data line with its status.
    """
    spark = text_lines.sparkSession
    outputs = {
        LANDED: ("raw", SOURCE_COLUMNS),
        REJECTED: ("quarantine", ("reason", "line_text")),
    }
    scratch_folder = create_scratch_folder(spark, "parsed_lines")
    parsed = create(parse_lines(text_lines), scratch_folder.path)

    def write_lines(status: str) -> DataFrame:
        name, columns = outputs[status]
        df = parsed.filter(F.col("status") == status).select(
            "file_name", "line_no", *columns
        )
        return overwrite(df, posixpath.join(folder, name)).withColumn(
            "status", F.lit(status)
        )

    written = run_concurrently(
        spark,
        {LANDED: lambda: write_lines(LANDED), REJECTED: lambda: write_lines(REJECTED)},
    )
    scratch_folder.discard()
    lines = written[LANDED].unionByName(written[REJECTED], allowMissingColumns=True)
    counts = dict(lines.groupBy("status").count().collect())
    log.info(
        "landed %d lines and rejected %d",
        counts.get(LANDED, 0),
        counts.get(REJECTED, 0),
    )
    require_equal(
        "landed and rejected lines",
        sum(counts.values()),
        text_lines.filter("line_no > 1").count(),
    )
    return lines.select("file_name", "line_no", "status", *SOURCE_COLUMNS)


def land_raw_sheets(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Land the yearly sheets as one raw table, tagging rows with their source sheet and normalizing only NaN.

    No cleaning is applied, so every downstream metric can be traced back to the source data. The job logs each
    sheet's row count, null counts and date range, and fails if the landed row count differs from the source's.
    """
    return land_sheets(
        read_yearly_sheets(spark, data_dir), target or scratch_path(spark, "raw")
    )


def land_csv_exports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Land the branches' CSV exports, parsing each file with its own header, and quarantine malformed lines.

    A truncated line or invalid number must not fail the load or be silently dropped. It is quarantined with its
    original text and rejection reason. The job fails unless the landed and rejected counts add up to the input count.
    """
    text_lines = read_table(spark, data_dir, "export_lines")
    return land_text_lines(text_lines, target or scratch_path(spark, "csv_landing"))
