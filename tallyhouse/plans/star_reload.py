"""Rebuild the integer-keyed star schema from the sheets in one run. See `staged_reload` for a checkpointed version."""

import logging
import posixpath
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import DataCheckError, require_equal
from tallyhouse.functions.keys import UNKNOWN_CUSTOMER_NUMBER
from tallyhouse.legacy.dimensions import numbered_customers, numbered_products
from tallyhouse.legacy.facts import FailedLookups, build_fact_with_keys
from tallyhouse.legacy.lines import clean
from tallyhouse.legacy.schema import STAR, filter_valid_lines, rejected_lines
from tallyhouse.legacy.star import resolve_star_target
from tallyhouse.operators.frames import row_counts
from tallyhouse.operators.joins import lookup
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import materialize, scratch_path, scratch_scope
from tallyhouse.sources.sheets import union_sheets
from tallyhouse.sources.sinks import overwrite
from tallyhouse.sources.tables import read_yearly_sheets
from tallyhouse.sources.targets import FolderTarget, Target
from tallyhouse.warehouse.dimensions import calendar_of

log = logging.getLogger(__name__)

DIMENSION_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dim_date": calendar_of,
    "dim_product": numbered_products,
    "dim_customer": numbered_customers,
}


@dataclass(frozen=True)
class ReloadReport:
    """Counts of removed duplicates, quarantined lines, failed lookups and loaded rows for one reload."""

    duplicates_removed: int
    lines_set_aside: int
    failed_lookups: FailedLookups
    rows_loaded: Mapping[str, int]


def create_scratch_target(spark: SparkSession) -> Target:
    """Create a star schema target in an isolated scratch folder, even if a database is configured."""
    return FolderTarget(spark, STAR, scratch_path(spark, "star"))


def build_dimensions(
    lines: DataFrame, write: Callable[[str, DataFrame], DataFrame]
) -> dict[str, DataFrame]:
    """Build the three dimensions concurrently from materialized lines, passing each to `write`."""
    actions = {
        name: lambda name=name: write(name, DIMENSION_BUILDERS[name](lines))
        for name in DIMENSION_BUILDERS
    }
    return run_concurrently(lines.sparkSession, actions)


def build_fact(lines: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Build the fact table with surrogate keys. `sales_key` is unique but not consecutive, which avoids a sort."""
    fact = build_fact_with_keys(
        lines, dimensions["dim_product"], dimensions["dim_customer"]
    )
    return fact.withColumn("sales_key", F.monotonically_increasing_id() + 1)


def _build_reload_report(
    raw: DataFrame,
    accepted: DataFrame,
    rejected: DataFrame,
    star: Mapping[str, DataFrame],
) -> ReloadReport:
    """Compute all reload metrics in one aggregation. Raises if the fact and accepted row counts differ."""
    fact = star["fact_sales"]
    audit_dfs = {
        "raw": raw,
        "accepted": accepted,
        "rejected": rejected,
        "guests": accepted.filter(F.isnull("customer_id")),
        "no_product": fact.filter(F.isnull("product_key")),
        "no_customer": fact.filter(F.col("customer_key") == UNKNOWN_CUSTOMER_NUMBER),
    }
    counts = dict(row_counts({**audit_dfs, **star}).collect())
    require_equal(
        "fact rows against accepted lines", counts["fact_sales"], counts["accepted"]
    )
    return ReloadReport(
        duplicates_removed=counts["raw"] - counts["accepted"] - counts["rejected"],
        lines_set_aside=counts["rejected"],
        failed_lookups=FailedLookups(
            counts["no_product"], counts["no_customer"] - counts["guests"]
        ),
        rows_loaded={name: counts[name] for name in star},
    )


def reload_star(
    raw: DataFrame, target: Target, quarantine_path: str, allow_empty: bool = False
) -> ReloadReport:
    """Rebuild the star schema in `target`, then overwrite the quarantine with the lines that fail schema validation.

    All checks run before anything is overwritten, so a missing or fully rejected source fails the run and leaves
    the previous tables and quarantine unchanged.
    """
    spark = raw.sparkSession
    cleaned = clean(raw)
    reports = []
    with scratch_scope(spark):
        accepted, rejected = run_concurrently(
            spark,
            {
                "accepted": lambda: materialize(filter_valid_lines(cleaned)),
                "rejected": lambda: materialize(rejected_lines(cleaned)),
            },
        ).values()
        if not allow_empty and accepted.isEmpty():
            raise DataCheckError(
                f"fact_sales would be empty, with {rejected.count():,} lines rejected"
            )
        # Surrogate key assignment already materializes the dimensions.
        dimensions = build_dimensions(accepted, lambda _, dimension: dimension)
        star = {**dimensions, "fact_sales": build_fact(accepted, dimensions)}
        target.replace(
            star,
            check=lambda tables: reports.append(
                _build_reload_report(raw, accepted, rejected, tables)
            ),
        )
        overwrite(rejected, quarantine_path)
    (report,) = reports
    log.info("%s", report)
    return report


def require_non_empty_fact(target: Target) -> None:
    """Raise if the published fact table is empty, which means the source was missing or fully rejected."""
    if target.read()["fact_sales"].isEmpty():
        raise DataCheckError("the published fact_sales is empty")


def denormalize_fact(star: Mapping[str, DataFrame]) -> DataFrame:
    """Join each published fact row to its product and customer attributes."""
    fact = star["fact_sales"]
    with_products = lookup(fact, star["dim_product"], ["product_key"], "inner")
    return lookup(
        with_products, star["dim_customer"], ["customer_key"], "inner", key_source=fact
    ).select(
        "sales_key",
        "date_key",
        "product_key",
        "stock_code",
        "description",
        "is_product",
        "customer_key",
        "customer_id",
        "country",
        "invoice_no",
        "quantity",
        "unit_price",
        "revenue",
        "transaction_type",
    )


def reload_from_sheets(
    spark: SparkSession, data_dir: str, target: Target, quarantine_path: str
) -> dict[str, DataFrame]:
    """Reload the star schema from the yearly sheets and return its published tables."""
    reload_star(
        union_sheets(read_yearly_sheets(spark, data_dir)), target, quarantine_path
    )
    return target.read()


def build_scratch_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Reload into a scratch folder and return the tables. Nothing is overwritten, so an empty result is allowed."""
    target = create_scratch_target(spark)
    raw = union_sheets(read_yearly_sheets(spark, data_dir))
    reload_star(raw, target, scratch_path(spark, "quarantine"), allow_empty=True)
    return target.read()


def star_full_reload(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild and publish the integer-keyed star schema from the sheets, and return the denormalized fact table.

    Lines that fail schema validation go to `target/quarantine`. The four tables are validated, then published
    together to `target/star` or the configured database, so a failed run leaves the previous tables readable.
    Without a target, the job writes to a scratch folder and no database is accessed.
    """
    if not target:
        return denormalize_fact(build_scratch_star(spark, data_dir))
    quarantine_path = posixpath.join(target, "quarantine")
    return denormalize_fact(
        reload_from_sheets(
            spark, data_dir, resolve_star_target(spark, target), quarantine_path
        )
    )
