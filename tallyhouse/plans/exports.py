"""Dashboard CSV exports. Their size is bounded by the calendar, the segments or a top-ten limit, not by data volume."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import MONEY
from tallyhouse.legacy import reports
from tallyhouse.legacy.dimensions import CUSTOMER_NATURAL_KEY
from tallyhouse.legacy.lines import clean
from tallyhouse.legacy.star import (
    compute_order_totals,
    compute_product_totals,
    resolve_star_target,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.ranking import row_index_in_partition
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, scratch_path
from tallyhouse.sources.sinks import overwrite_csv_file, read_csv_file
from tallyhouse.sources.tables import read_raw


@dataclass(frozen=True)
class ExportLayout:
    """An export's sort order, and the label and amount columns used by `list_export_rows`."""

    order: Sequence[Column | str]
    label: Sequence[str]
    amount: str


def _export_layouts() -> dict[str, ExportLayout]:
    cohort_cols = ["cohort_month", "month_number"]
    return {
        "mom_growth": ExportLayout(["year_month"], ["year_month"], "revenue"),
        "rfm_segmentation": ExportLayout(
            [F.desc("total_revenue"), "segment"], ["segment"], "total_revenue"
        ),
        "cohort_retention": ExportLayout(cohort_cols, cohort_cols, "retention_pct"),
        "top_products": ExportLayout(["place"], ["stock_code"], "total_revenue"),
    }


def _aggregate_totals(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Aggregate cleaned lines to the order and product grains in a single pass, so deduplication runs only once."""
    order_cols = ["invoice_no", "invoice_date", *CUSTOMER_NATURAL_KEY]
    product_cols = ["stock_code", "description"]
    type_col = "transaction_type"
    totals = materialize(
        clean(raw)
        .groupingSets(
            [[type_col, *order_cols], [type_col, *product_cols]],
            type_col,
            *order_cols,
            *product_cols
        )
        .agg(
            (F.grouping("stock_code") == 1).alias("is_order"),
            F.count("*").alias("lines"),
            F.sum("quantity").alias("quantity"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return totals.filter("is_order"), totals.filter("NOT is_order")


def _build_reports(orders: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    return {
        "mom_growth": reports.compute_monthly_growth(orders),
        "rfm_segmentation": reports.compute_segment_totals(orders),
        "cohort_retention": reports.cohort_retention(orders),
        "top_products": reports.get_best_sellers(products, line_count="lines"),
    }


def write_exports(
    orders: DataFrame, products: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Build the exports from order and product totals, overwrite them under `folder`, and read each one back."""
    spark = orders.sparkSession
    layouts = _export_layouts()
    exports = _build_reports(orders, products)

    def write_export(name: str) -> DataFrame:
        path = overwrite_csv_file(exports[name], folder, name, layouts[name].order)
        return read_csv_file(spark, path, exports[name].schema)

    return run_concurrently(
        spark, {name: partial(write_export, name) for name in exports}
    )


def list_export_rows(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per data row in the exported files, numbered in file order."""
    return union_all(
        exports[name].select(
            F.lit(name).alias("export_name"),
            (row_index_in_partition() + 1).alias("row_no"),
            F.concat_ws("/", *layout.label).alias("label"),
            F.col(layout.amount).cast(MONEY).alias("amount"),
        )
        for name, layout in _export_layouts().items()
    )


def dashboard_csv_exports(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    star: str | None = None,
) -> DataFrame:
    """Export growth, segments, cohorts and top products as sorted CSV files, and return the rows read back.

    The dashboard tool imports one file per chart, `target/NAME/NAME.csv`. Reading the files back confirms that they
    contain the computed results. If `star` is a reload's target, its tables are read instead of the raw table.
    """
    if star:
        tables = resolve_star_target(spark, star).read()
        totals = compute_order_totals(tables), compute_product_totals(tables)
    else:
        totals = _aggregate_totals(read_raw(spark, data_dir))
    return list_export_rows(
        write_exports(*totals, target or scratch_path(spark, "exports"))
    )
